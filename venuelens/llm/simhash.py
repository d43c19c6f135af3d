"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in at least one of ``m`` segments. Each
distinct fingerprint is therefore indexed by each of its segments, probes the small Hamming ball around each, and
verifies candidates by their full distance. There are no false negatives.

Fingerprints are deduplicated before the search. Skewed index buckets are split into tiles, and each tile emits a
spanning forest of its matches, so the full set of pairs is never materialized as rows.
"""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.batches import slices_by_size, text_udf, sanitize_text
from venuelens.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    star_edges,
    union_sets,
)
from venuelens.llm.rows import to_keyed_rows, anti_join_keys
from venuelens.operators.joins import broadcast_if_small, join_skewed
from venuelens.operators.ranking import top_k
from venuelens.operators.tiles import JoinSide, tiled_apply
from venuelens.session import checkpointed, register_module_by_value

register_module_by_value(__name__)

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_ENTRIES_PER_TILE = 2048
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes, duplicates included.

    A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle counts as one shingle.
    The fingerprint is zero if the text is null or has no words.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in texts.to_pylist()],
            pa.int64(),
        )

    return text_udf(lambda: fingerprint_batch, "long")(
        sanitize_text(text).cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id, the smallest id in the document's connected component.

    Edges connect fingerprints within Hamming distance ``max_distance``. There is one output row per input row,
    including duplicates. component_id is null only if all ids in the group are null. Texts without words form one
    group. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = docs.select(
        F.col(id_column).alias("doc_id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(checkpointed(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, nulls last, with ties broken by content.

    Grouping uses only keys and fingerprints. ``anti_join_keys`` filters the texts in their input partitions.
    """
    rows = to_keyed_rows(docs, id_column, text)
    groups = near_duplicate_groups(rows, "key", "text", shingle_words, max_distance)
    key_counts = (
        groups.selectExpr("doc_id AS key", "doc_id = component_id AS stays")
        .groupBy("key", "stays")
        .count()
    )
    duplicate_keys = checkpointed(key_counts.filter("NOT stays OR count > 1"))
    n_duplicate_keys, n_tied_keys = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    deduplicated = anti_join_keys(
        rows, duplicate_keys.select("key"), n_duplicate_keys
    ).select("row")
    if n_tied_keys:
        tied_rows = rows.join(
            broadcast_if_small(
                duplicate_keys.filter("stays").select("key"), n_tied_keys
            ),
            "key",
            "left_semi",
        )
        deduplicated = deduplicated.union(
            top_k(
                tied_rows, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
            ).select("row")
        )
    return deduplicated.select("row.*")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Add component_id to a materialized DataFrame of doc_id and fingerprint.

    ``n_segments`` only affects performance, which is best when a segment has about log2(number of fingerprints) bits.
    """
    distinct = checkpointed(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        _build_similarity_edges(distinct, max_distance, n_segments)
    ).toDF("fingerprint", "root")
    linked = checkpointed(distinct.join(roots, "fingerprint"))
    n_linked = linked.count()
    min_ids = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    labels = join_skewed(linked, broadcast_if_small(min_ids, n_linked), "root").select(
        "fingerprint", "linked_id"
    )
    labels = distinct.join(broadcast_if_small(labels, n_linked), "fingerprint", "left")
    labels = labels.select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return join_skewed(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _build_similarity_edges(
    distinct: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Build edges that preserve the similarity graph's components. Index entries hash into cells of about half a tile."""
    segments = [
        range(
            _FINGERPRINT_BITS * i // n_segments,
            _FINGERPRINT_BITS * (i + 1) // n_segments,
        )
        for i in range(n_segments)
    ]
    radii = range(max_distance // n_segments + 1)
    probe_variants = [
        (segment, flipped)
        for segment in segments
        for radius in radii
        for flipped in combinations(segment, radius)
    ]
    n_cells = max(1, math.ceil(2 * n_segments * distinct.count() / _ENTRIES_PER_TILE))

    def explode_join_keys(variants: list[tuple]) -> DataFrame:
        masks = ", ".join(
            f"struct({_bit_mask(segment)}L AS mask, {_bit_mask(flipped)}L AS flip)"
            for segment, flipped in variants
        )
        rows = distinct.selectExpr("fingerprint", f"inline(array({masks}))")
        # Hamming distance is symmetric, so only the greater of two segment values needs to probe.
        rows = rows.withColumn("key", F.expr("(fingerprint & mask) ^ flip")).filter(
            "key <= (fingerprint & mask)"
        )
        return rows.select(
            "fingerprint",
            "key",
            F.pmod(F.xxhash64("key"), F.lit(n_cells)).alias("cell"),
        )

    probes = JoinSide(
        explode_join_keys(probe_variants),
        "fingerprint",
        _ENTRIES_PER_TILE * math.ceil(len(probe_variants) / n_segments / 2),
    )
    index = JoinSide(
        explode_join_keys([(segment, ()) for segment in segments]),
        "fingerprint",
        _ENTRIES_PER_TILE,
    )
    return tiled_apply(
        probes,
        index,
        ["cell"],
        lambda left, right: _build_verified_forest(left, right, max_distance),
        EDGE_SCHEMA,
    )


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(1 << bit for bit in bits) - (
        (_FINGERPRINT_BITS - 1 in bits) << _FINGERPRINT_BITS
    )


def _build_verified_forest(
    probes: pa.Table, index: pa.Table, max_distance: int
) -> pa.Table:
    index = index.sort_by("key")
    index_keys = index["key"].to_numpy()
    probe_keys = probes["key"].to_numpy()
    starts = np.searchsorted(index_keys, probe_keys)
    sizes = np.searchsorted(index_keys, probe_keys, side="right") - starts
    starts = starts[sizes > 0]
    probe_nodes = probes["fingerprint"].to_numpy()[sizes > 0]
    sizes = sizes[sizes > 0]
    nodes, node_ids = np.unique(
        np.append(probe_nodes, index["fingerprint"].to_numpy()), return_inverse=True
    )
    (probe_nodes, index_nodes), roots = np.split(
        node_ids, [len(probe_nodes)]
    ), np.arange(len(nodes))
    for part in slices_by_size(sizes, _PAIRS_AT_ONCE):
        counts = sizes[part]
        left = np.repeat(probe_nodes[part], counts)
        right = index_nodes[
            np.repeat(starts[part] - np.cumsum(counts) + counts, counts)
            + np.arange(len(left))
        ]
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        roots = union_sets(roots, left[is_match], right[is_match])
    return pa.table(star_edges(nodes, roots))
