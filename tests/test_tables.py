"""Test table storage and the shared folder."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows, settings
from venuelens.session import run_concurrently, get_shared_folder
from venuelens.sources.tables import (
    APPENDED,
    FOLDER_COLUMN,
    FULL,
    Database,
    upsert_kind,
)


def test_failed_write_preserves_existing_table(spark, tmp_path):
    database = Database(spark, tmp_path / "odd [name] {1}")
    database.write("numbers", spark.range(2))
    with pytest.raises(Exception, match="half way"):
        database.write(
            "numbers",
            spark.range(100).filter(
                F.assert_true(F.col("id") < 90, "half way").isNull()
            ),
        )
    assert rows(database.read("numbers")) == [(0,), (1,)]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    database = Database(spark, tmp_path)
    database.write("numbers", spark.range(1))
    database.table("numbers").write(spark.range(1, 2), APPENDED)
    snapshot_df = database.read("numbers")
    database.write("numbers", snapshot_df.selectExpr("id + 10 as id"))
    assert rows(snapshot_df) == [(0,), (1,)]
    assert rows(database.read("numbers")) == [(10,), (11,)]


def test_upsert_replaces_rows_with_matching_key(spark, tmp_path):
    table = Database(spark, tmp_path).table("names")
    for kind, records in (
        (FULL, [(1, "a"), (2, "a")]),
        (upsert_kind("id"), [(2, "c"), (3, "c")]),
        (upsert_kind("id"), []),
    ):
        table.write(create_df(spark, "id int, name string", records), kind)
    table.write(
        create_df(spark, "id int, name string", [(3, "b"), (4, None)]),
        upsert_kind("id"),
    )
    assert rows(table.read()) == [(1, "a"), (2, "c"), (3, "b"), (4, None)]


def test_compaction_reduces_part_count_and_preserves_rows(spark, tmp_path):
    table = Database(spark, tmp_path).table("names")

    def write_part(kind: str, records: list[tuple]) -> None:
        table.write(
            create_df(spark, "id int, name string", records).withColumn(
                FOLDER_COLUMN, F.expr("string(id % 2)")
            ),
            kind,
        )

    write_part(FULL, [(i, "old") for i in range(4)])
    for batch in (
        [(0, None)],
        [(1, "a")],
        [],
        [(1, "b"), (1, "c")],
        [(2, "d")],
        [(2, None)],
        [(4, "e")],
    ):
        write_part(upsert_kind("id", deleting=True), batch)
        table.compact(every=2)
    assert len(table.live_parts()) == 4
    assert rows(table.read()) == [(1, "b"), (1, "c"), (3, "old"), (4, "e")]
    assert (
        rows(table.read(folders={"0"})) == [(4, "e")]
        and rows(table.read(folders={"none"})) == []
    )


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    database = Database(spark, tmp_path)
    database.write(
        "nothing",
        spark.range(0).selectExpr("'a' as folder", "id"),
        partition_by=["folder"],
    )
    assert database.read("nothing").columns == ["folder", "id"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table reviews"):
        Database(spark, tmp_path).read("reviews")


def test_default_output_path_is_unique_subfolder_of_shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first_path = Database(spark).path
            second_path = Database(spark).path
    assert first_path != second_path and Path(first_path).parent == tmp_path


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(10**6).count, lambda: 2) == [10**6, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
