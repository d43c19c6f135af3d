import hashlib
import struct
from collections import Counter

import corpus_pipeline
from tests.llm.support import collect_row_counts, generate_text, table
from venuelens.sources.tables import Database

DOCUMENTS = "doc_id long, text string, lang string"
ITEMS = "item_id long, text string"


def write_tables(spark, directory, documents, items):
    table(spark, documents, DOCUMENTS).write.parquet(
        str(directory / "documents.parquet")
    )
    table(spark, items, ITEMS).write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


def test_each_stage_drops_only_expected_rows(spark, tmp_path, library):
    clean = [(seed, generate_text(200, seed), "ab") for seed in range(10)]
    clean += [
        (seed, generate_text(200, seed, "žu šý čá ňó"), "cd") for seed in range(10, 20)
    ]
    clean += [
        (20, generate_text(50_000, 20), None),
        (None, generate_text(200, 21), "ab"),
        (0, generate_text(200, 22), "ab"),
    ]
    non_alphabetic = [(30, None, "ab"), (31, "", None), (32, "12 34 !", "cd")]
    duplicates = [
        clean[1],
        (40, clean[2][1].upper(), "ab"),
        (41, clean[20][1] + " tail", "ab"),
    ]
    benchmark_text = generate_text(30, 99)
    contaminated = [
        (
            50,
            f"{generate_text(100, 50)} {benchmark_text} {generate_text(100, 51)}",
            "ab",
        )
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        clean + non_alphabetic + duplicates + contaminated,
        [(1, benchmark_text), (2, None)],
    )

    encoded = corpus_pipeline.run_pipeline(
        spark, input_dir, str(tmp_path / "out")
    ).collect()

    output_db = Database(spark, tmp_path / "out")
    documents = Database(spark, input_dir).read("documents")
    expected_by_stage = {
        "language_id": clean + duplicates + contaminated,
        "near_dedup": clean + contaminated,
        "decontamination": clean,
    }
    for name, rows in expected_by_stage.items():
        assert output_db.read(name).dtypes == documents.dtypes
        assert collect_row_counts(
            output_db.read(name), "doc_id", "text", "lang"
        ) == Counter(rows)
    actual = [
        (
            row.doc_id,
            struct.unpack(f"<{row.n_tokens}I", row.token_ids),
            row.decoded_sha256,
        )
        for row in encoded
    ]
    assert Counter(actual) == {
        (
            doc_id,
            tuple(library.encode(text).ids),
            hashlib.sha256(text.encode()).hexdigest(),
        ): 1
        for doc_id, text, _ in clean
    }


def test_empty_input_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run_pipeline(spark, write_tables(spark, tmp_path, [], []))
    assert result.collect() == [] and result.columns[:2] == ["doc_id", "n_tokens"]
