from venuelens import cli
from venuelens.llm import queries


def test_cli_discovers_corpus_jobs_and_passes_options(spark, small, tmp_path):
    assert len(cli.discover_jobs([queries])) == 10
    cli.main(
        [
            "document_shards",
            small,
            "--n-shards",
            "3",
            "--save-to",
            str(tmp_path / "shards"),
        ],
        [queries],
    )
    assert {
        row.shard for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    } == {0, 1, 2}
