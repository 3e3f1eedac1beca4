"""Extract articles from web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count in each page of its host. Tokens generated by the same part of a template
have the same vector and form an equivalence class. The template consists of the frequent classes that are consistently
ordered and nested. The gaps between template tokens are slots, some of which contain the article.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.llm.batches import BatchColumns, map_batches
from vitalspark.llm.expressions import null_to_empty
from vitalspark.llm.markup import FLOW_TAGS, Page, parse_page
from vitalspark.llm.slots import SlottedPage, Template, iter_class_layouts
from vitalspark.llm.tables import MaterializedTable, join_group_aggregates, store

HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
OCCURRENCES_SCHEMA = (
    "token long, element long, is_text boolean, count int, n_texts int, article long"
)
LAYOUTS_SCHEMA = "class long, tokens array<long>, slot long, article_owner long"
# A class must have the same layout on at least this fraction of its pages. The rest may have malformed markup.
MIN_VALID_SHARE = 0.9
MIN_RECURRING_TEXT_SHARE = 0.75


def _map_pages(
    pages: DataFrame,
    keys: list[str],
    func: Callable[[Page, Template], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over each parsed page and its joined template, prefixing each output row with ``keys``."""
    n_columns = len(StructType.fromDDL(schema))

    def process_batch(
        html_docs: pa.Array,
        hosts: pa.Array,
        templates: pa.Array,
        *key_columns: pa.Array,
    ) -> BatchColumns:
        template_cache, page_indices, rows = {}, [], []
        for page_index, (html, host) in enumerate(
            zip(html_docs.to_pylist(), hosts.to_pylist())
        ):
            if host not in template_cache:
                template_cache[host] = _template_from_entries(
                    templates[page_index].as_py() or []
                )
            rows += func(parse_page(html), template_cache[host])
            page_indices += [page_index] * (len(rows) - len(page_indices))
        output_columns = [
            [row[column_index] for row in rows] for column_index in range(n_columns)
        ]
        return (
            *(
                column.take(pa.array(page_indices, pa.int64()))
                for column in key_columns
            ),
            *output_columns,
        )

    input_df = pages.select(
        F.make_valid_utf8(null_to_empty("html")),
        F.col("host").alias("_host"),
        "template",
        *keys,
    )
    return map_batches(
        input_df,
        process_batch,
        f"{pages.select(keys).schema.toNullable().toDDL()}, {schema}",
    )


def _template_from_entries(entries: list[dict]) -> Template:
    return Template(
        {
            entry["token"]: entry["class"]
            for entry in entries
            if entry["class"] is not None
        },
        {entry["token"]: entry["share"] for entry in entries if entry["share"]},
        {entry["token"] for entry in entries if entry["is_stock"]},
    )


def _join_templates(
    pages: DataFrame, entries: DataFrame, host_counts: MaterializedTable
) -> DataFrame:
    """Join each page to its host's template entries.

    Entries are limited to frequent tokens, so a template has only a few times as many tokens as an average page.
    """
    template = F.collect_list(F.struct("token", "class", "share", "is_stock")).alias(
        "template"
    )
    templates = store(
        entries.groupBy("host").agg(template).join(host_counts.hinted(), "host"),
        F.sum(F.size("template")),
    )
    return join_group_aggregates(
        pages, templates, ["host"], spread_by="page", how="left"
    )


def _iter_token_occurrences(page: Page, template: Template) -> Iterator[tuple]:
    content_blocks = SlottedPage(page, template).filling
    prose_blocks = [
        block for block in content_blocks if block.element.tag in FLOW_TAGS
    ] or content_blocks
    article_hash = sum(block.token for block in prose_blocks) % 2**63
    element_by_text_token = {block.token: block.element.token for block in page.blocks}
    text_counts = Counter(block.element.token for block in page.blocks)
    for token, count in Counter(page.tokens).items():
        yield token, element_by_text_token.get(
            token, token
        ), token in element_by_text_token, count, text_counts[token], article_hash


def _find_shared_tokens(pages: DataFrame, host_counts: MaterializedTable) -> DataFrame:
    """Find tokens that occur on multiple pages of a host.

    ``class`` is a fingerprint of the token's occurrence vector, computed by summing per-page hashes.
    """
    untemplated_pages = pages.withColumn("template", F.lit(None).cast("array<int>"))
    occurrences = _map_pages(
        untemplated_pages, ["host", "page"], _iter_token_occurrences, OCCURRENCES_SCHEMA
    )
    tokens = occurrences.groupBy("host", "token", "element", "is_text").agg(
        F.xxhash64(F.sum(F.xxhash64("page", "count").cast("decimal(20)"))).alias(
            "class"
        ),
        F.count("*").alias("support"),
        F.sum("count").alias("count"),
        F.sum("n_texts").alias("n_texts"),
        (F.min("article") != F.max("article")).alias("in_several_articles"),
    )
    # Text that recurs only in duplicates of the same article is article content, not boilerplate.
    tokens = tokens.filter("support > 1 AND (in_several_articles OR NOT is_text)")
    return join_group_aggregates(
        store(tokens).df, host_counts, ["host"], spread_by="token"
    )


def _find_frequent_classes(frequent_tokens: DataFrame) -> DataFrame:
    """Find equivalence classes with at least two tokens.

    Classes that are mostly text are excluded because they are passages shared between articles, not template markup.
    """
    classes = frequent_tokens.groupBy("host", "class", "support")
    classes = classes.agg(
        F.collect_list("token").alias("tokens"), F.count_if("is_text").alias("n_texts")
    )
    return classes.filter("size(tokens) >= greatest(2, 2 * n_texts)").drop("n_texts")


def _find_recurring_text_elements(tokens: DataFrame) -> DataFrame:
    """Find frequent elements whose text mostly recurs across pages, such as an ad slot filled from a small pool."""
    elements = tokens.groupBy("host", F.col("element").alias("token"))
    recurring_share = F.expr(
        "sum(if(is_text, count, 0)) / nullif(sum(if(is_frequent AND NOT is_text, n_texts, 0)), 0)"
    )
    return elements.agg(
        (recurring_share >= MIN_RECURRING_TEXT_SHARE).alias("is_stock")
    ).filter("is_stock")


def _iter_layouts(page: Page, template: Template) -> Iterator[tuple]:
    layouts = list(iter_class_layouts(page, template))
    slotted_page = SlottedPage(
        page,
        Template(
            {token: class_id for class_id, tokens, _ in layouts for token in tokens}
        ),
    )
    article_owner = slotted_page.slot_owner(slotted_page.main_container())
    return (
        (class_id, tokens, slot, article_owner if article_owner in tokens else None)
        for class_id, tokens, slot in layouts
    )


def _resolve_class_nesting(
    pages: DataFrame, classes: DataFrame, host_counts: MaterializedTable
) -> DataFrame:
    """Return the tokens of classes that have a consistent, valid layout.

    ``share`` is the fraction of the class's pages on which the token's element contains the article.
    """
    candidate_entries = classes.selectExpr(
        "host", "class", "explode(tokens) AS token", "0D AS share", "false AS is_stock"
    )
    layouts = _map_pages(
        _join_templates(pages, candidate_entries, host_counts),
        ["host"],
        _iter_layouts,
        LAYOUTS_SCHEMA,
    )
    layouts = store(layouts.groupBy(layouts.columns).count()).df
    valid_layouts = layouts.groupBy("host", "class", "tokens", "slot").agg(
        F.sum("count").alias("count")
    )
    valid_layouts = valid_layouts.join(
        classes.drop("tokens").hint("merge"), ["host", "class"]
    )
    valid_layouts = valid_layouts.filter(
        F.col("count") >= MIN_VALID_SHARE * F.col("support")
    )
    entries = valid_layouts.select(
        "host",
        "class",
        "slot",
        "support",
        F.posexplode("tokens").alias("position", "token"),
    )
    votes = layouts.groupBy("host", F.col("article_owner").alias("token")).agg(
        F.sum("count").alias("votes")
    )
    entries = entries.join(votes.hint("merge"), ["host", "token"], "left")
    return entries.withColumn("share", F.col("votes") / F.col("support")).drop("votes")


def _add_and_count_hosts(pages: DataFrame) -> tuple[DataFrame, MaterializedTable]:
    host = F.nullif(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit("")).alias(
        "host"
    )
    pages = pages.select(
        "page_id", "url", "html", host, F.xxhash64("page_id", "url").alias("page")
    )
    return pages, store(
        pages.dropna(subset="host").groupBy("host").agg(F.count("*").alias("n_rows"))
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Infer each host's template from all of its ``pages`` (page_id, url, html), returning one row per token.

    A class must occur on at least ``min_pages`` pages and at least ``min_share`` of its host's pages. The output
    columns are host, token, class, support (the class's page count), position (within the class), slot (the preceding
    token of the enclosing class), share and is_stock, as in ``slots.Template``.

    Pages without a host are skipped, and duplicate rows are counted separately. Null html is treated as empty, and
    pages are parsed in full regardless of length or depth. Other columns are ignored. Empty input returns no rows.
    """
    pages, host_counts = _add_and_count_hosts(pages)
    pages = pages.dropna(subset="host")
    is_frequent = F.col("support") >= F.greatest(
        F.lit(min_pages), min_share * F.col("n_rows")
    )
    tokens = _find_shared_tokens(pages, host_counts).withColumn(
        "is_frequent", is_frequent
    )
    classes = store(_find_frequent_classes(tokens.filter("is_frequent"))).df
    return _resolve_class_nesting(pages, classes, host_counts).join(
        _find_recurring_text_elements(tokens), ["host", "token"], "full"
    )


def extract_articles(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the page_id, url and main ``text`` of each page, using the templates from ``infer_templates``.

    Text blocks are decoded, trimmed and joined with newlines. A page with no host or no matching template is treated
    as a single slot and extracted from its markup alone. Ties between containers resolve to the first one.

    Null or empty html produces empty text, and pages are never truncated. Each input row produces one output row,
    including duplicates and rows with a null page_id or url. Other columns are ignored. Empty input returns no rows.
    """

    def extract_text(page: Page, template: Template) -> list[tuple]:
        return [
            ("\n".join(block.text for block in SlottedPage(page, template).article()),)
        ]

    pages, host_counts = _add_and_count_hosts(pages)
    return _map_pages(
        _join_templates(pages, templates, host_counts),
        ["page_id", "url"],
        extract_text,
        "text string",
    )
