"""Tests that article text is extracted exactly from templated pages. All sites are synthetic."""

import random
import time
from collections import defaultdict
from html.parser import HTMLParser
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import generate_text, table
from tests.support import get_shared_data_dir
from vitalspark.llm import jobs
from vitalspark.llm.markup import parse_page
from vitalspark.llm.slots import SlottedPage, Template, iter_class_layouts
from vitalspark.llm.templates import infer_templates, extract_articles

PAGE_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic.test": """<!DOCTYPE html><html><head><title>{title}</title><script>x = "</p>"</script></head><body>
        <header><h1><a href="/">Site</a></h1></header><nav><ul><li><a href="/a">Home</a></ul></nav>
        <div class="cookie-notice">We use cookies.</div><main><article><header><h1>{title}</h1></header>
        <div class="entry">{paragraphs}<div class="ad">{advert}</div></div><footer>See {advert}</footer></article>
        <section id="comments">{comments}</section><form><label>Mail</label><button>Send</button></form></main>
        <aside>{advert}</aside><footer>&copy; Site</footer></body></html>""",
    "nameless.test": """<body><div class="k1"><a href="/a">Home</a> <a href="/b">News</a></div>
        <div class="about">{about}</div><div class="x"><h1>{title}</h1>{paragraphs}<div class="q">{advert}</div>
        <p>Thanks for reading, and tell your friends.</p></div><div class="y">{comments}</div><div>{advert}</div>""",
    "tables.test": """<table><tr><td><a href="/a">Home</a><br><a href="/b">News</a><td><h1>{title}</h1>
        {paragraphs}<td><p>{about}</p><p>{advert}</p></table>""",
    "flat.test": """<body><div><a href="/">Home</a></div><h1>{title}</h1>{paragraphs}<div>{advert}</div><div>Site""",
    "boxes.test": """<div class="page sidebar-left"><div class="post"><h1>{title}</h1><div class="b">{boxes}</div></div>
        <div class="y">{comments}</div><div class="sidebar">{advert}</div></div>""",
}


def generate_site_pages(host: str, n_pages: int) -> list[tuple[str, str, str]]:
    """Return (URL, HTML, article text) for each generated page. Some pages have comments longer than the article."""
    rng, pages = random.Random(host), []
    for page_id in range(n_pages):
        title, *body = (
            generate_text(rng.random(), rng.randint(4, 60) if page_id % 5 else 3)
            for _ in range(rng.randint(2, 6))
        )
        comments = (
            generate_text(rng.random(), 15 if page_id % 5 else 150)
            for _ in range(rng.randint(0, 3))
        )
        html = LAYOUTS[host].format(
            title=title,
            paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in body),
            boxes="".join(
                f'<div class="line"><p>{paragraph}</p></div>' for paragraph in body
            ),
            comments="".join(
                f'<div class="z"><p>{comment}</p></div>' for comment in comments
            ),
            advert=generate_text(page_id % 3, 12),
            about=generate_text("about", 400),
        )
        pages.append((f"https://{host}/{page_id}", html, "\n".join([title, *body])))
    return pages


def collect_extracted_articles(spark: SparkSession, rows: list[tuple]) -> list[tuple]:
    pages_df = table(spark, rows, PAGE_SCHEMA)
    return sorted(
        map(tuple, extract_articles(pages_df, infer_templates(pages_df)).collect()),
        key=str,
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;\n\t<b>c</b><i>d</i> </p><p> </p><P>e<br>f",
            "a & b é cd\ne\nf",
        ),
        ("plain 1 < 2 &lt;p&gt;", "plain 1 < 2 <p>"),
        (
            '<p title="a > b">x<!-- <p>no</p> --><style>p {}</style><SCRIPT a>"<p>"</SCRIPT >y</div></span>',
            "xy",
        ),
        (
            '<p>a<span class="ad"><span>no</span>no</span>b<button>no</button></p><p hidden>no</p>',
            "ab",
        ),
        (
            "<article><ul><li>a<li>b</ul><blockquote><p>c</blockquote><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ('<form><div class="has-sidebar"><h1>a</h1><p>b</p></div></form>', "a\nb"),
        (
            f'<h1>a</h1><div class="text"><p>{"b" * 9}</p><ul><li><a href="/">c</a></ul></div>',
            f"a\n{'b' * 9}\nc",
        ),
        (
            '<ul><li><a href="/">no</a></ul><p>a<ul><li><a href="/">b</a></ul><p>c<ul><li><a href="/">no</a>',
            "a\nb\nc",
        ),
        (
            '<div class="t"><p>a<div class="side-note">b</div><p>c<div class="blue-sidebar">no</div></div>',
            "a\nb\nc",
        ),
        (
            '<nav>no</nav><div class="post comments-open"><h2>a</h2><p>some text</p></div>',
            "a\nsome text",
        ),
        (
            "<div><h1>a</h1><p>b<section><h2>c</h2><p>a long text</section><section>d</div>",
            "a\nb\nc\na long text\nd",
        ),
        (
            f'<p>{"a" * 60}<div class="code"><pre>{"b" * 99}</pre></div><p>c',
            f"{'a' * 60}\n{'b' * 99}\nc",
        ),
        ("<nav><button>never closed</nav><p>a", "a"),
        ("<nav>no</nav><article></article><footer>no</footer>", ""),
        ("<p>a<script>never closed", "a"),
        ("<div>" * 5_000 + "deep" + "<a " * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_without_template(html: str, text: str) -> None:
    assert (
        "\n".join(
            block.text for block in SlottedPage(parse_page(html), Template()).article()
        )
        == text
    )


@pytest.mark.parametrize(
    ("tokens", "valid"),
    [
        ([10, 20, 21, 20, 21, 11, 12], [(1, [10, 11, 12], None), (2, [20, 21], 10)]),
        ([10, 20, 21, 21, 20, 11, 12], [(1, [10, 11, 12], None)]),
        ([10, 20, 11, 21, 12], [(1, [10, 11, 12], None)]),
        ([10, 20, 21, 11, 20, 21, 12], [(1, [10, 11, 12], None)]),
    ],
    ids=["nested", "out of order", "crossing", "in two slots"],
)
def test_valid_equivalence_classes_are_ordered_and_nested(
    tokens: list[int], valid: list[tuple]
) -> None:
    page = parse_page("")
    page.tokens = tokens
    assert (
        list(
            iter_class_layouts(page, Template({token: token // 10 for token in tokens}))
        )
        == valid
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(
    spark: SparkSession,
) -> None:
    rows = [
        (page_id, url, html)
        for page_id, (url, html, _) in enumerate(
            generate_site_pages("nameless.test", 20)
        )
    ]
    tokenized_pages = [parse_page(html).tokens for _, _, html in rows]
    tokens_by_vector = defaultdict(set)
    tokens_by_class = defaultdict(set)
    for token in {token for page in tokenized_pages for token in page}:
        tokens_by_vector[tuple(page.count(token) for page in tokenized_pages)].add(
            token
        )
    for row in (
        infer_templates(table(spark, rows, PAGE_SCHEMA))
        .dropna(subset="class")
        .collect()
    ):
        tokens_by_class[row["class"]].add(row.token)
    assert (
        tokens_by_vector[(1,) * 20] in tokens_by_class.values()
        and len(tokens_by_class) > 1
    )
    assert all(
        tokens in tokens_by_vector.values() for tokens in tokens_by_class.values()
    )


def test_extracts_articles_from_all_site_layouts(either: SparkSession) -> None:
    pages = list(
        enumerate(page for host in LAYOUTS for page in generate_site_pages(host, 30))
    )
    expected = sorted(
        ((page_id, url, text) for page_id, (url, _, text) in pages), key=str
    )
    assert (
        collect_extracted_articles(
            either, [(page_id, url, html) for page_id, (url, html, _) in pages]
        )
        == expected
    )


def test_extracts_full_article_across_dissimilar_sibling_elements(
    spark: SparkSession,
) -> None:
    layout = """<div class="top"><p>{teaser}</p></div><h1>{0}</h1><div class="lead"><p>{1}</p></div>
        <div class="body"><p>{2}</p><p>{3}</p></div><div class="q">{teaser}</div>
        <section id="more"><h2>{4}</h2><p>{5}</p></section>
        <div class="y"><h2>{heading}</h2><p>{comment}</p></div><div class="w"><h2>{4}</h2><p>{teaser}</p></div>"""
    cases = []
    for page_id in range(24):
        parts = [
            generate_text(f"{page_id} {part_index}", n_words)
            for part_index, n_words in enumerate([4, 25, 60, 60, 3, 30])
        ]
        heading = f"{page_id} comments" if page_id % 2 else "What readers say"
        html = layout.format(
            *parts,
            heading=heading,
            teaser=generate_text(f"t{page_id}", 25),
            comment=generate_text(f"c{page_id}", 25),
        )
        cases.append(
            (
                page_id,
                f"https://site{page_id % 2}.test/{page_id}",
                html,
                "\n".join(parts),
            )
        )
    assert collect_extracted_articles(spark, [case[:3] for case in cases]) == sorted(
        ((*case[:2], case[3]) for case in cases), key=str
    )


def test_non_semantic_markup_requires_template() -> None:
    for _, html, text in generate_site_pages("nameless.test", 5):
        assert (
            "\n".join(
                block.text
                for block in SlottedPage(parse_page(html), Template()).article()
            )
            != text
        )


def test_handles_edge_case_rows_and_duplicate_pages(spark: SparkSession) -> None:
    long_page_paragraphs = [generate_text(seed, 40) for seed in range(3_000)]
    cases = [
        *(
            (
                page_id,
                f"http://copies.test/{page_id}",
                "<nav>no</nav><h1>a</h1><p>b</p>",
                "a\nb",
            )
            for page_id in range(6)
        ),
        *[(10, "http://twice.test/", "<p>again</p>", "again")] * 2,
        (11, None, "<p>no host</p>", "no host"),
        (12, "not a url", None, ""),
        (None, "http://copies.test/", "", ""),
        (
            13,
            "http://long.test/",
            "<p>".join(long_page_paragraphs),
            "\n".join(long_page_paragraphs),
        ),
    ]
    assert collect_extracted_articles(spark, [case[:3] for case in cases]) == sorted(
        ((*case[:2], case[3]) for case in cases), key=str
    )
    assert collect_extracted_articles(spark, []) == []


class PlainTextParser(HTMLParser):
    """Reference parser that extracts all text from an HTML fragment, starting a new block at each non-inline tag."""

    def __init__(self, fragment: str) -> None:
        super().__init__()
        self.blocks = [""]
        self.feed(fragment)
        self.close()
        self.text = "\n".join(
            " ".join(block.split()) for block in self.blocks if block.strip()
        )

    def handle_starttag(self, tag: str, attributes: object = None) -> None:
        if tag not in ("a", "b", "i", "em", "span", "code"):
            self.blocks.append("")

    handle_endtag = handle_starttag

    def handle_data(self, data: str) -> None:
        self.blocks[-1] += data


ARTICLE_PARTS = [
    '<section id="side-effects"><h2>Side effects</h2><p>{}</p></section><section id="related-work">{}</section>',
    '<h2 id="binary-search">{}</h2><h3 id="search">Search</h3><div class="search-tree"><p>{}</p></div>',
    '<p>The <span class="share-price">42 dollars</span> quote of {}.</p>',
    '<pre><code>x = 1 <span class="hljs-comment"># {}</span> <span class="token comment"># {}</span></code></pre>',
    '<table><tr class="header"><th>Land<td>Count</tr><tr><td><a href="/f">{}</a></td><td>{}</td></tr></table>',
    '<ul><li><a href="/a">{}</a></li><li><a href="/b">{}</a></li></ul>',
    "<h2>Ingredients</h2><ul><li>salt</li><li>{}</li></ul><section><h2>Method</h2><p>{}</p></section>",
    "<div>{}" * 300,
]


def wrap_in_boilerplate(article_html: str, depth: int = 0) -> str:
    """Return a page with boilerplate both around and inside the article element."""
    return f"""{"<div>" * depth}<nav>MENU</nav><article class="post comments-open">{article_html}<div class="ad-slot">AD</div>
        <ul class="related-things"><li><a href="/">MORE</a></ul><div class="comment-list">SAID</div></article>
        <div class="sidebar">SIDEBAR</div><div id="comments">COMMENT</div>"""


def test_keeps_content_with_boilerplate_like_attributes_links_or_repetition(
    spark: SparkSession, tmp_path: Path
) -> None:
    articles_by_url = {
        f"https://{host}{part_index}.test/{page_index}": f"<h2>{{}}</h2><p>{{}}</p>{part}".format(
            *(
                generate_text((host, part_index, page_index, position), 6)
                for position in range(2 + part.count("{}"))
            )
        )
        for part_index, part in enumerate(ARTICLE_PARTS)
        for host, n_pages in [("lone", 1), ("site", 30)]
        for page_index in range(n_pages)
    }
    rows = [
        (page_id, url, wrap_in_boilerplate(article_html))
        for page_id, (url, article_html) in enumerate(articles_by_url.items())
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    actual = dict(
        jobs.page_articles(spark, str(tmp_path)).select("url", "text").collect()
    )
    assert actual == {
        url: PlainTextParser(article_html).text
        for url, article_html in articles_by_url.items()
    }


def test_extracts_deeply_nested_pages_in_linear_time() -> None:
    def time_extraction(html: str, expected_text: str) -> float:
        start = time.thread_time()
        assert (
            "\n".join(
                block.text
                for block in SlottedPage(parse_page(html), Template()).article()
            )
            == expected_text
        )
        return time.thread_time() - start

    def time_at_depth(depth: int) -> float:
        unclosed_tags_seconds = time_extraction(
            "<div><h1>a</h1><p>b" * depth, "\n".join("ab" * depth)
        )
        return unclosed_tags_seconds + time_extraction(
            wrap_in_boilerplate("<h1>T</h1><p>Body text</p>", depth), "T\nBody text"
        )

    assert time_at_depth(10) < time_at_depth(20_000) < 80 * time_at_depth(1_000)


def test_extracted_text_matches_article_element_on_shared_dataset(
    spark: SparkSession,
) -> None:
    data_dir = get_shared_data_dir("sf0.01")
    for page in (
        jobs.page_articles(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "pages"), "page_id")
        .collect()
    ):
        assert (
            page.text
            == PlainTextParser(
                page.html.partition("<article>")[2].partition("</article>")[0]
            ).text
        )
        assert page.n_chars == len(page.text) > 0
