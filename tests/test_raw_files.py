"""Test jobs that ingest raw JSON and CSV files. All records, including malformed ones, are synthetic."""

import csv
import json
import random

import pytest

from tests.support import rows, settings, write_table
from venuelens.plans import exports
from venuelens.plans.exports import export_csv, flatten_json_to_csv
from venuelens.plans.loads import RejectedRecordError, load_table
from venuelens.plans.maps import load_map_points
from venuelens.sources import deliveries
from venuelens.sources.tables import Database
from venuelens.streaming.ingest import json_columns_stream

USERS_CSV = 'name,fans,user_id\r\n"Lee, ""Al""",1,u1\r\nKim,2,\r\n"two\nlines",3,u2\r\nshort\r\nBo,4,u1\r\n'


def read_csv_records(folder, table: str) -> list[dict]:
    texts = [path.read_text() for path in sorted(folder.glob(f"{table}/*/*.csv"))]
    return [record for text in texts for record in csv.DictReader(text.splitlines())]


@pytest.fixture(params=[exports.WIDE_COLUMNS, 1], ids=["columns", "joined text"])
def either_writer(request, monkeypatch):
    monkeypatch.setattr(exports, "WIDE_COLUMNS", request.param)


def test_json_is_flattened_to_csv_with_union_of_keys(spark, tmp_path, either_writer):
    lines = [
        r'{"id": 1, "a": {"b c": "x\r\ny", "empty": {}}, "tags": ["é", {"k": null}]}',
        '{"id": 2, "a": true, "a_bc": 2.5, "gone": null}',
        '{"id": 3, "a": {"b c": "first"}, "a.b c": "last \\ud83d"}',
        '{"id": 4, "cut',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/shop-1.json").write_text("\n".join(lines))
    flatten_json_to_csv(spark, tmp_path / "in", tmp_path)

    empty_record = dict.fromkeys(["a", "a_bc", "a_bc_2", "gone", "tags"], "")
    assert sorted(
        read_csv_records(tmp_path, "shop_csv"), key=lambda record: record["id"]
    ) == [
        empty_record | {"id": "1", "a_bc_2": "x  y", "tags": '["é",{"k":null}]'},
        empty_record | {"id": "2", "a": "true", "a_bc": "2.5"},
        empty_record | {"id": "3", "a_bc_2": "last ?"},
    ]
    output_db = Database(spark, tmp_path)
    assert rows(output_db.read("column_collisions"), "path", "header") == [
        ("a.b c", "a_bc_2"),
        ("a_bc", "a_bc"),
    ]
    assert rows(output_db.read("json_quarantine")) == [(3, "shop", lines[3])]


def test_arbitrary_json_keys_map_to_unique_csv_headers(spark, tmp_path, either_writer):
    headers_by_key = {
        "": "_",
        "a\nb": "a_b_2",
        "a_b": "a_b",
        "t`ick": "t`ick",
        'q",': 'q",',
        "É": "É",
        "é": "é_2",
        "*": "*",
    }
    headers_by_key |= {
        "K": "K",
        "k": "k.2",
        "k_2": "k_2",
        "#": "#",
        "back\\slash": "back\\slash",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/odd name.json").write_text(json.dumps(headers_by_key))
    flatten_json_to_csv(spark, tmp_path / "in", tmp_path)
    assert read_csv_records(tmp_path, "odd%20name_csv") == [
        {header: header for header in headers_by_key.values()}
    ]


def test_flatten_json_supports_very_wide_schemas(spark, tmp_path):
    widths = {"a": 7000, "b": 7000, "c": 25_000, "narrow": 1}
    (tmp_path / "in").mkdir()
    for dataset, width in widths.items():
        (tmp_path / f"in/{dataset}.json").write_text(
            json.dumps({f"k{n}": n for n in range(width)}) + "\n{}"
        )
    assert flatten_json_to_csv(spark, tmp_path / "in", tmp_path).count() == sum(
        widths.values()
    )
    for dataset, width in widths.items():
        empty_record, full_record = sorted(
            read_csv_records(tmp_path, f"{dataset}_csv"),
            key=lambda record: record["k0"],
        )
        assert full_record == {
            f"k{n}": str(n) for n in range(width)
        } and empty_record == dict.fromkeys(full_record, "")


def test_lines_with_invalid_utf8_are_quarantined(spark, tmp_path):
    invalid_lines = [b'{"name": "Caf\xc3', b'{"name": "Caf\xe9"}']
    (tmp_path / "in").mkdir()
    (tmp_path / "in/shop.json").write_bytes(
        b"\n".join([*invalid_lines, '{"name": "Café"}'.encode()])
    )
    assert rows(
        flatten_json_to_csv(spark, tmp_path / "in", tmp_path), "text_value"
    ) == [("Café",)]
    assert rows(
        Database(spark, tmp_path).read("json_quarantine").selectExpr("binary(line)")
    ) == [(line,) for line in invalid_lines]
    for job in exports.discover_json_columns, json_columns_stream:
        assert rows(job(spark, tmp_path / "in"), "path", "n_lines") == [("name", 1)]


def test_export_csv_uses_inferred_json_schema(spark, tmp_path):
    (tmp_path / "tips.json").write_text(
        '{"votes": {"so cool": 1}}\n{"text": "a,\\nb", "tags": [1]}\n'
    )
    export_csv(spark, str(tmp_path / "tips.json"), str(tmp_path / "tips_csv"))
    assert read_csv_records(tmp_path, "tips_csv") == [
        {"tags": "", "text": "", "votes_socool": "1"},
        {"tags": "[1]", "text": "a, b", "votes_socool": ""},
    ]


def test_multiline_records_are_reassembled_across_file_splits(spark, tmp_path):
    rng = random.Random(5)
    fields = [
        "plain",
        "",
        '""',
        '"a,b"',
        '"one\ntwo"',
        '"\n\n"',
        '"q""\n""q"',
        '",\n,"',
        '5" nail',
    ]
    records = [",".join([str(i), *rng.choices(fields, k=3)]) for i in range(300)]
    (tmp_path / "a b+c%.csv").write_text("\n".join(["h1,h2,h3,h4", *records]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        actual = rows(
            deliveries.read_csv_files(spark, str(tmp_path), "any"),
            "line_id",
            "file_name",
            "header",
            "line",
        )
    assert [row[1:] for row in actual] == [
        ("a b+c%.csv", "h1,h2,h3,h4", record) for record in records
    ]


@pytest.mark.parametrize("later_name", ["plain", '""', '"Lee, Al"', '"two\nlines"'])
def test_unterminated_quote_rejects_only_one_line(spark, tmp_path, later_name):
    valid_records = [f"u{i},{later_name if i == 500 else 'x'}" for i in range(1001)]
    (tmp_path / "users.csv").write_text(
        "\n".join(["user_id,name", valid_records[0], 'stray,"open', *valid_records[1:]])
    )
    assert (
        load_table(spark, str(tmp_path / "users.csv"), str(tmp_path), "users").count()
        == 1001
    )
    assert rows(Database(spark, tmp_path).read("users_rejected"), "line") == [
        ('stray,"open',)
    ]


def test_load_supports_very_long_multiline_records(spark, tmp_path):
    name = "line\n" * 110_000
    (tmp_path / "users.csv").write_text(f'user_id,name\nu0,"{name}"')
    assert rows(
        load_table(spark, str(tmp_path / "users.csv"), str(tmp_path), "users"), "name"
    ) == [(name,)]


def test_load_keeps_last_valid_record_per_key_and_rejects_invalid_records(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_bytes(USERS_CSV.encode())
    (tmp_path / "in/2.csv").write_text(
        "user_id,member_since\nu3,2020-01\n", encoding="utf-8-sig"
    )
    for _ in range(2):
        load_table(spark, str(tmp_path / "in"), str(tmp_path), "users")

    output_db = Database(spark, tmp_path)
    expected = [
        ("u1", "Bo", None, "demo"),
        ("u2", "two\nlines", None, "demo"),
        ("u3", None, "2020-01", "demo"),
    ]
    assert rows(output_db.read("users", as_stored=True)) == expected
    assert rows(output_db.read("users_rejected"), "reason", "line") == [
        ("key", "Kim,2,"),
        ("shape", "short"),
    ]


def test_merge_load_preserves_existing_rows_and_columns_missing_from_source(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "users",
        [{"user_id": "u0", "name": "Old"}, {"user_id": "u1", "favourites": []}],
    )
    (tmp_path / "new.csv").write_bytes(USERS_CSV.encode())
    merged_df = load_table(
        spark, str(tmp_path / "new.csv"), str(tmp_path), "users", merge=True
    )
    assert rows(merged_df, "user_id", "name", "favourites", "origin") == [
        ("u0", "Old", None, "kept"),
        ("u1", "Bo", [], "updated"),
        ("u2", "two\nlines", None, "inserted"),
    ]


def test_strict_load_fails_on_first_invalid_record_and_unknown_table_raises(
    spark, tmp_path
):
    (tmp_path / "users.csv").write_bytes(USERS_CSV.encode())
    paths = str(tmp_path / "users.csv"), str(tmp_path / "out")
    with pytest.raises(
        RejectedRecordError, match="record 2, in users.csv, has a bad key"
    ):
        load_table(spark, *paths, "users", strict=True)
    with pytest.raises(ValueError, match="unknown table 'tips'"):
        load_table(spark, *paths, "tips")
    assert not (tmp_path / "out").exists()


def test_load_map_points_parses_files_and_counts_rejected_records(spark, tmp_path):
    (tmp_path / "points-1.csv").write_text(
        'id,stars,lat,lon\n"Al\\\'s,\nDiner", 4.50 ,1,2\n,,,\n\nb"ad,1,1,1\nBare\n'
    )
    points_df = load_map_points(spark, tmp_path, tmp_path / "out")
    assert rows(points_df, "title", "stars", "latitude") == [
        ("Al's,\nDiner - 4.50", 4.5, 1.0),
        ("Bare - ", None, None),
    ]
    assert rows(Database(spark, tmp_path / "out").read("map_point_files")) == [
        ("points-1.csv", 2, 3)
    ]
    rejected_df = Database(spark, tmp_path / "out").read("map_points_rejected")
    assert rows(rejected_df, "line") == [("",), (",,,",), ('b"ad,1,1,1',)]
