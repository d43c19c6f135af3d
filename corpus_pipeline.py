"""Corpus preprocessing pipeline: language filtering, near-deduplication, benchmark decontamination and BPE encoding.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from venuelens.llm import bpe, decontamination, language, queries, simhash
from venuelens.llm.vocabulary import load_vocabulary
from venuelens.session import configure, repartition_if_small
from venuelens.sources.tables import Database


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents, then drop documents with no letters or low confidence."""
    return language.filter_by_language(
        _prepare_stage_input(spark, docs), queries.fit_on_training_split(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group."""
    return simhash.drop_near_duplicates(
        _prepare_stage_input(spark, docs), shingle_words=3, max_distance=3
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    benchmark = Database(spark, sf_dir).read("benchmark")
    return decontamination.drop_contaminated(
        _prepare_stage_input(spark, docs), benchmark, window_words=10
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents, returning doc_id, n_tokens, digests of the ids and decoded text, and packed token_ids."""
    return queries.with_digests(
        bpe.round_trip(_prepare_stage_input(spark, docs), load_vocabulary())
    )


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Configure the session and repartition small inputs.

    A stage may run standalone in any session, and its input may have too few files to use all cores.
    """
    configure(spark)
    return repartition_if_small(docs, "doc_id")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents table. Each writes Parquet under its stage name for the next stage to read.

    If ``out_dir`` is omitted, output goes to a new directory under ``spark.checkpoint.dir``.
    """
    docs = Database(spark, sf_dir).read("documents")
    output_db = Database(spark, out_dir)
    for name, stage in STAGES:
        docs = output_db.write(name, stage(spark, docs, sf_dir))
    return docs
