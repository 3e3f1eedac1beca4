"""Near-duplicate detection using one-permutation MinHash with optimal densification (Shrivastava, 2017).

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash. Bands of bins are hashed into
LSH buckets. Bucket members are compared with only a few centres (a star topology), so the number of candidate edges is
linear rather than quadratic in the bucket size. If a large bucket still spans several components, as happens with
boilerplate, its members are re-bucketed by their rarest shingles. This prefix filter is exact, so no link within a
bucket is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import (
    BatchColumns,
    to_list_array,
    map_batches,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from vitalspark.llm.buckets import (
    TILE_KEYS,
    ExactDuplicates,
    count_required_blocks,
    cut_into_tiles,
    mark_largest_component_settled,
    assign_star_centres,
)
from vitalspark.llm.components import connected_components, merge_components
from vitalspark.llm.expressions import null_to_empty
from vitalspark.llm.prefixes import build_prefix_entries, build_weighted_sets
from vitalspark.llm.tables import (
    MaterializedTable,
    join_group_aggregates,
    deduplicate_by_id,
    store,
)
from vitalspark.operators.groups import named
from vitalspark.runtime import GROUP_ROWS, get_row_limit, repartition_fixed

SIGNATURES_SCHEMA = "id long, n_shingles long, fingerprint_a long, fingerprint_b long, buckets array<long>"
LINKS_SCHEMA = "id long, other long"
# Per-document overhead added to the shingle count when sizing blocks, and the number of first-pass blocks per tile side.
DOCUMENT_WEIGHT = 256
BLOCKS_PER_TILE_SIDE = 8
# Number of documents used as centres in each block of a multi-block star.
CENTRES_PER_BLOCK = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the shingle count per text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words yields one shingle,
    or none if it has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    text_idx = pc.list_parent_indices(tokens).to_numpy()[is_word]
    words = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that a short text still fills one shingle.
    n_words = np.bincount(text_idx, minlength=len(texts))
    pad_width = width - 1
    padded = np.zeros(len(text_idx) + len(texts) * pad_width, np.uint64)
    padded[np.arange(len(text_idx)) + text_idx * pad_width] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    counts = np.maximum(n_words - pad_width, n_words > 0)
    starts = concat_ranges(lengths_to_offsets(n_words + pad_width)[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[starts + shift])

    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    text_idx = lengths_to_parent_indices(counts)
    run_starts = find_run_starts(text_idx, hashes)
    return hashes[run_starts], np.bincount(text_idx[run_starts], minlength=len(texts))


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Map each hash to one of ``n_bins`` equal-width bins."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).astype(
        np.int64
    )


def one_permutation_signatures(
    hashes: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the minimum hash per bin for each set from ``compute_shingle_sets``. Empty sets get all zeros.

    Each empty bin copies the first non-empty bin in a probe sequence that depends only on the bin index. Two sets
    therefore match in any bin with probability equal to their Jaccard similarity, and adjacent empty bins are
    densified independently.
    """
    text_idx = lengths_to_parent_indices(sizes)
    bins = _assign_bins(hashes, n_bins)
    min_idx = find_run_starts(text_idx, bins)
    signatures = np.zeros((len(sizes), n_bins), np.uint64)
    is_filled = np.zeros((len(sizes), n_bins), bool)
    (
        signatures[text_idx[min_idx], bins[min_idx]],
        is_filled[text_idx[min_idx], bins[min_idx]],
    ) = (hashes[min_idx], True)

    probes = (
        mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
        .reshape(n_bins, n_bins)
        .argsort(axis=0)
    )
    text_idx, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for probe in probes:
        found = is_filled[text_idx, probe[empty_bins]]
        signatures[text_idx[found], empty_bins[found]] = signatures[
            text_idx[found], probe[empty_bins[found]]
        ]
        text_idx = text_idx[~found]
        empty_bins = empty_bins[~found]
    return signatures


@dataclass(frozen=True)
class MinHash:
    """Similarity and LSH banding settings. The defaults miss about 2 in 100,000 pairs at 75% Jaccard similarity."""

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.bands <= 64:
            raise ValueError("bands must be from 1 to 64")

    def sign(self, ids: pa.Array, texts: pa.Array) -> BatchColumns:
        """Compute the ``SIGNATURES_SCHEMA`` columns for a batch: each set's fingerprint and its bucket per band."""
        hashes, sizes = compute_shingle_sets(texts, self.shingle_words)
        signatures = one_permutation_signatures(
            hashes, sizes, self.bands * self.band_rows
        )
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), (len(sizes), 1))
        for row in range(self.band_rows):
            buckets = mix64(mix64(buckets) + signatures[:, row :: self.band_rows])

        def sum_per_set(values: np.ndarray) -> pa.Array:
            return pa.array(
                np.diff(
                    lengths_to_offsets(values.view(np.int64))[lengths_to_offsets(sizes)]
                ),
                mask=sizes == 0,
            )

        buckets = to_list_array(
            buckets[sizes > 0].view(np.int64).ravel(), (sizes > 0) * self.bands
        )
        return ids, sizes, sum_per_set(hashes), sum_per_set(mix64(hashes)), buckets

    def overlaps(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the weighted overlap of the sorted ``query`` set with each set in the flattened ``candidates``."""
        positions = np.minimum(np.searchsorted(query, candidates), len(query) - 1)
        return np.diff(
            lengths_to_offsets(weights[positions] * (query[positions] == candidates))[
                lengths_to_offsets(lengths)
            ]
        )

    def _link(
        self,
        block: pa.Table,
        elements: np.ndarray,
        weights: np.ndarray,
        lengths: np.ndarray,
        n_centres: int,
    ) -> pa.Table:
        """Return ``LINKS_SCHEMA`` edges between a block's component ids, verified against the full document sets.

        Each of the first ``n_centres`` documents is compared with the later documents that share a bucket with it but
        belong to another component. Pairs whose overlap upper bound is below the threshold are skipped.
        """
        columns = ("component_id", "bands", "n_shingles", "most_shared")
        initial_components, bands, sizes, max_overlap = (
            block[name].to_numpy() for name in columns
        )
        components = initial_components.copy()
        offsets = lengths_to_offsets(lengths)
        for centre in range(min(n_centres, len(block) - 1)):
            min_overlap = -(
                -self.min_percent * (sizes + sizes[centre]) // (100 + self.min_percent)
            )
            is_candidate = np.minimum(max_overlap, max_overlap[centre]) >= min_overlap
            is_candidate &= (bands & bands[centre] != 0) & (
                components != components[centre]
            )
            candidates = centre + np.flatnonzero(is_candidate[centre:])
            if not len(candidates):
                continue
            centre_slice = slice(*offsets[centre : centre + 2])
            candidate_sets = elements[
                concat_ranges(offsets[candidates], lengths[candidates])
            ]
            matches = candidates[
                self.overlaps(
                    elements[centre_slice],
                    candidate_sets,
                    lengths[candidates],
                    weights[centre_slice],
                )
                >= min_overlap[candidates]
            ]
            if len(matches):
                ids_to_merge = components[np.append(matches, centre)]
                components[np.isin(components, ids_to_merge)] = ids_to_merge.min()
        changed_ids, first_idx = np.unique(
            initial_components[components != initial_components], return_index=True
        )
        edges = {
            "id": changed_ids,
            "other": components[components != initial_components][first_idx],
        }
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in edges.items()}
        )

    def link_texts(self, block: pa.Table) -> pa.Table:
        """Find the links in one block of a star. The search is exhaustive if the star has a single block."""
        block = block.sort_by("id")
        hashes, sizes = compute_shingle_sets(
            block["text"].combine_chunks(), self.shingle_words
        )
        n_centres = (
            len(block) if block["n_blocks"][0].as_py() == 1 else CENTRES_PER_BLOCK
        )
        return self._link(
            block, hashes, np.ones(len(hashes), np.int8), sizes, n_centres
        )

    def link_sets(self, tile: pa.Table) -> pa.Table:
        """Find the links in a tile of sets from ``build_weighted_sets``, skipping pairs where both are ``settled``."""
        tile = tile.sort_by([("settled", "ascending"), ("id", "ascending")])
        classes, weights = (
            pc.list_flatten(tile[name]).to_numpy() for name in ("classes", "weights")
        )
        lengths = pc.list_value_length(tile["classes"]).to_numpy()
        n_unsettled = pc.sum(pc.invert(tile["settled"])).as_py()
        return self._link(tile, classes, weights, lengths, n_unsettled)


def _weight(n_elements: Column, block_weight: int) -> Column:
    return F.least(n_elements + DOCUMENT_WEIGHT, F.lit(block_weight))


def _with_components(df: DataFrame, components: MaterializedTable) -> DataFrame:
    df = df.drop("component_id").join(components.hinted(), "id", "left")
    return df.withColumn("component_id", F.coalesce("component_id", "id"))


def _find_split_star_members(
    members: DataFrame, components: MaterializedTable
) -> MaterializedTable:
    """Return the member ids of stars that span multiple components, with one row per star and member."""
    members = _with_components(members, components)
    is_split = F.min("component_id") < F.max("component_id")
    split_stars = store(
        members.groupBy("centre")
        .agg(*named(n_rows=F.count("*"), is_split=is_split))
        .filter("is_split")
    )
    return store(
        join_group_aggregates(members, split_stars, ["centre"], spread_by="id").select(
            "id"
        )
    )


def _merge_by_rare_shingles(
    texts: DataFrame, components: MaterializedTable, method: MinHash
) -> MaterializedTable:
    """Find the remaining links among ``texts`` by prefix filtering and merge them into ``components``.

    Stars with few unsettled members are processed first, because the components they form let the larger stars skip
    most of their comparisons.
    """

    def hash_shingles(ids: pa.Array, texts: pa.Array) -> BatchColumns:
        hashes, sizes = compute_shingle_sets(texts, method.shingle_words)
        return ids, to_list_array(hashes.view(np.int64), sizes)

    sets = build_weighted_sets(
        map_batches(texts, hash_shingles, "id long, elements array<long>")
    )
    entries = build_prefix_entries(
        _with_components(sets, components), method.min_percent
    )
    aggregates = named(
        bands=F.expr("bit_or(shiftleft(1L, int(bucket & 63)))"),
        most_shared=F.max("most_shared"),
    )
    members = store(entries.groupBy("centre", "id", "n_classes").agg(*aggregates))
    if not members.size:
        return components

    block_weight = get_row_limit(texts, GROUP_ROWS)
    weight = _weight(F.col("n_classes"), block_weight)
    side_weight = block_weight * BLOCKS_PER_TILE_SIDE
    sets = sets.selectExpr(
        "id",
        "size AS n_shingles",
        "classes.name AS classes",
        "classes.weight AS weights",
    )

    def mark_settled(members: DataFrame, components: MaterializedTable) -> DataFrame:
        return mark_largest_component_settled(
            _with_components(members.drop("n_open"), components), "component_id"
        )

    def link_and_merge(
        members: DataFrame, components: MaterializedTable
    ) -> MaterializedTable:
        tiles = cut_into_tiles(members, weight, side_weight, F.col("settled")).join(
            sets.hint("merge"), "id"
        )
        links = store(
            repartition_fixed(tiles, *TILE_KEYS)
            .groupBy(TILE_KEYS)
            .applyInArrow(lambda tile: method.link_sets(tile), LINKS_SCHEMA)
        )
        return merge_components(components, links.df) if links.size else components

    members, is_oversized = (
        mark_settled(members.df, components),
        F.col("n_open") * DOCUMENT_WEIGHT > side_weight,
    )
    components, oversized = link_and_merge(
        members.filter(~is_oversized), components
    ), store(members.filter(is_oversized))
    return (
        link_and_merge(mark_settled(oversized.df, components), components)
        if oversized.size
        else components
    )


def _find_components(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> MaterializedTable:
    """Build components by verifying each star in blocks that all include its centre.

    Multi-block stars that still span several components get a second pass with the prefix filter.
    """
    block_weight = get_row_limit(members, GROUP_ROWS)
    weight = F.when(
        F.col("id") != F.col("centre"), _weight(F.col("n_shingles"), block_weight)
    )
    sizes = named(
        n_blocks=count_required_blocks(weight, block_weight), n_rows=F.count("*")
    )
    stars = store(members.groupBy("centre").agg(*sizes))
    members = join_group_aggregates(members, stars, ["centre"], spread_by="id").drop(
        "n_rows"
    )
    block_ids_expr = "if(id = centre, sequence(0, n_blocks - 1), array(pmod(xxhash64(id), n_blocks)))"
    blocks = members.selectExpr(
        "*",
        f"explode({block_ids_expr}) block",
        "id component_id",
        "n_shingles most_shared",
    )
    blocks = repartition_fixed(
        blocks.join(texts.hint("merge"), "id"), "centre", "block"
    ).groupBy("centre", "block")
    components = connected_components(
        store(
            blocks.applyInArrow(lambda block: method.link_texts(block), LINKS_SCHEMA)
        ).df
    )
    if stars.df.filter("n_blocks > 1").isEmpty():
        return components
    split_members = _find_split_star_members(members.filter("n_blocks > 1"), components)
    if not split_members.size:
        return components
    return _merge_by_rare_shingles(
        texts.join(split_members.hinted(), "id", "semi"), components, method
    )


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Transitively cluster ``docs`` (doc_id, text) whose shingle Jaccard similarity is at least ``min_percent``.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id in its cluster) and kept (true
    for that document). Identical sets are compared only once, and only candidate texts are shuffled.

    A null text or one without words has an empty set and forms a singleton cluster. Texts are never truncated, and the
    threshold is inclusive. Rows with a null doc_id are dropped, and duplicate doc_ids resolve to the maximum text.
    Other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text").select(
        F.col("doc_id").alias("id"), null_to_empty("text").alias("text")
    )
    exact_duplicates = ExactDuplicates(
        store(map_batches(docs, method.sign, SIGNATURES_SCHEMA)).df
    )

    # Buckets with the same centre form one star. Two members share a bucket if their band bitmasks overlap.
    entries = exact_duplicates.originals().select(
        "id", "n_shingles", F.posexplode("buckets").alias("position", "bucket")
    )
    band_mask = F.expr("bit_or(shiftleft(1L, position))").alias("bands")
    members = store(
        assign_star_centres(entries)
        .groupBy("centre", "id", "n_shingles")
        .agg(band_mask)
    )
    texts = store(docs.join(members.hinted(), "id", "semi")).df

    clusters = exact_duplicates.share(_find_components(members.df, texts, method).df)
    clusters = clusters.selectExpr(
        "id AS doc_id", "n_shingles", "coalesce(component_id, original) AS component_id"
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))
