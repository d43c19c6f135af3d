import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    table,
    with_edge_case_ids,
)
from venuelens.llm import components, queries, simhash
from venuelens.sources.literals import create_literal_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    """Return counts of (id, fingerprint, smallest id in the connected component) using all-pairs comparison."""
    groups = {value: {value} for _, value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    component_ids = {
        value: min(
            (i for i, other in rows_with_id if other in groups[value]), default=None
        )
        for value in groups
    }
    return Counter(
        (doc_id, value, component_ids[value]) for doc_id, value in fingerprints
    )


def collect_unsigned_groups(groups):
    return Counter(
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in groups.collect()
    )


def test_grouping_matches_brute_force_for_edge_cases_and_long_texts(spark):
    base_text = generate_text(2000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c " * 24_000,
        base_text + " tail",
        base_text.upper(),
        generate_text(50, 2),
        base_text,
    ]
    rows = [*with_edge_case_ids(texts), (None, "only a null id has this text")]
    expected = reference_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert (
        collect_unsigned_groups(simhash.near_duplicate_groups(table(spark, rows)))
        == expected
    )
    assert simhash.near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.parametrize("max_distance, segments", [(3, 2), (5, 3)])
def test_grouping_matches_brute_force_with_skewed_tiles(
    spark, monkeypatch, max_distance, segments
):
    monkeypatch.setattr(simhash, "_ENTRIES_PER_TILE", 128)
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 5000)
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(60)] + [
        0xFFFF << 48 | rng.getrandbits(22) for _ in range(300)
    ]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    fingerprints = list(enumerate(rng.sample(values, len(values))))
    rows = [(doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints]
    signed_df = create_literal_df(spark, rows, "doc_id long, fingerprint long")
    assert collect_unsigned_groups(
        simhash.group_fingerprints(signed_df, max_distance, segments)
    ) == reference_groups(fingerprints, max_distance)


def test_merges_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 100)
    nodes = random.Random(0).sample(range(-1000, 1000), 1000)
    path, star = nodes[:600], nodes[600:]
    pairs = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges = create_literal_df(
        spark, [(max(pair), min(pair)) for pair in pairs], components.EDGE_SCHEMA
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        roots = dict(components.connected_components(edges).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert roots == dict.fromkeys(path, min(path)) | dict.fromkeys(star, min(star))


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(3000, seed) for seed in range(3))
    expected = [(1, text_a), (1, text_b), (None, text_c), (7, None)]
    docs = table(
        spark,
        [
            *expected,
            *expected,
            (None, text_a),
            (2, text_a + " tail"),
            (3, text_b.upper()),
            (8, ""),
        ],
    )
    result = simhash.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes and collect_row_counts(
        result, "doc_id", "text"
    ) == Counter(expected)


def test_deduplication_does_not_shuffle_text(spark):
    docs = create_literal_df(
        spark,
        [
            (1, generate_text(99, 1)),
            (2, generate_text(99, 1)),
            (3, generate_text(99, 3)),
        ],
        "doc_id long, text string",
    )
    result = simhash.drop_near_duplicates(docs)
    assert (
        "Exchange hashpartitioning"
        not in result._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_row_counts(result, "doc_id") == {(1,): 1, (3,): 1}


def test_near_duplicates_query_matches_reference(spark, small):
    rows = pq.read_table(f"{small}/documents.parquet").to_pylist()
    groups = reference_groups(
        [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    )
    expected = Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in groups
    )
    assert collect_row_counts(queries.near_duplicates(spark, small)) == expected
