import random
import re
from collections import Counter

import duckdb
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    uses_python_udf,
    table,
    with_edge_case_ids,
)
from venuelens.llm import decontamination, queries, queries_sql
from venuelens.llm.decontamination import drop_contaminated, find_overlaps

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_words(text):
    return tuple(
        re.findall(
            WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
    )


def reference_overlaps(docs, items):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    lengths = set(map(len, ngram_index))
    results = Counter()
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        positions = sorted(
            {position for i, n in matches for position in range(i, i + n)}
        )
        item_ids = sorted(
            {item for i, n in matches for item in ngram_index[words[i : i + n]]}
        )
        results[
            doc_id, len(words), len(positions), tuple(positions), tuple(item_ids)
        ] += 1
    return results


def collect_overlaps(spark, docs, items):
    result = find_overlaps(table(spark, docs), table(spark, items, BENCHMARK_SCHEMA))
    assert not uses_python_udf(result)
    return Counter(
        (
            doc_id,
            n_words,
            n_matched,
            tuple(i for start, end in spans for i in range(start, end)),
            tuple(item_ids),
        )
        for doc_id, n_words, n_matched, spans, item_ids in result.collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_finds_all_overlaps_for_items_of_any_length(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "_BLOCK_WORDS", 17)
    rng = random.Random(0)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices(["a", "B", "c,", "é"], [8, 8, 1, 1], k=n_words))

    items = [(n, generate_repetitive_text(n)) for n in range(3, 40)] + [
        (1, "É"),
        (2, "two WORDS"),
        (2, "é é"),
        (100, "a " * 12),
    ]
    items += [(None, "it's we'll"), (50, None), (51, "..."), items[-1]]
    docs = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_repetitive_text(rng.randint(1, 80)) for _ in range(200)),
            "a " * 30,
        ]
    )
    assert collect_overlaps(spark, docs, items) == reference_overlaps(docs, items)


def test_overlap_requires_ten_consecutive_words_at_any_offset(spark):
    item_words = [f"w{index}" for index in range(40)]
    passages = [
        " ".join(item_words[start : start + size])
        for start in range(30)
        for size in (9, 10)
    ]
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(m, m)}"
        for passage in passages
        for n, m in ((0, 0), (7, 0), (0, 3))
    ]
    docs = list(
        enumerate(
            [*texts, generate_text(150_000, 1) + "\n" + "-".join(item_words).upper()]
        )
    )
    items = [(9, " ".join(item_words))]
    actual = collect_overlaps(spark, docs, items)
    assert actual == reference_overlaps(docs, items)
    assert Counter(row[2] for row in actual) == {0: 90, 10: 90, 40: 1}


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_overlaps(spark, [(1, "some words")], []) == {(1, 2, 0, (), ()): 1}
    assert collect_overlaps(spark, [], [(1, "some words")]) == {}


def test_drops_only_contaminated_rows(spark):
    clean = [(1, "nothing here"), (1, "nothing here"), (None, None), (2, "a secret")]
    docs = table(spark, [*clean, (1, "the Secret Answer!"), (None, "secret answer")])
    result = drop_contaminated(
        docs, table(spark, [(0, "secret answer")], BENCHMARK_SCHEMA)
    )
    assert result.dtypes == docs.dtypes and collect_row_counts(
        result, "doc_id", "text"
    ) == Counter(clean)


def test_benchmark_overlaps_query_matches_reference_sql(spark, medium):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{medium}/{name}.parquet").create_view(name)
    expected = connection.sql(queries_sql.BENCHMARK_OVERLAPS)
    result = queries.benchmark_overlaps(spark, medium)
    rows = collect_row_counts(result)
    assert result.columns == expected.columns and rows == Counter(expected.fetchall())
    assert any(row[-1] for row in rows)
