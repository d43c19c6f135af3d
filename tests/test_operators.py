"""Test the generic operators against plain Python. Small tile sizes exercise the hot-key code paths."""

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, sort_rows, read_pandas, rows
from venuelens.operators import columns, joins
from venuelens.operators.proximity import join_within_radius
from venuelens.operators.running import (
    with_running_max,
    with_running_sum,
    with_row_numbers,
)
from venuelens.operators.tiles import (
    JoinSide,
    tiled_cross_join,
    tiled_apply,
    tiled_join,
)
from venuelens.plans.maps import marker_clusters


def test_running_aggregates_carry_across_chunks(spark):
    rng = random.Random(1)
    records = [
        (rng.choice(["hot", "hot", "cold", None]), at, rng.choice([None, *range(99)]))
        for at in range(200)
    ]
    window_args = (["key"], F.floor(F.col("at") / 7), ["at"])
    summed_df = with_running_sum(
        create_df(spark, "key string, at int, value int", records),
        "sum",
        F.col("value"),
        *window_args,
    )

    expected = []
    for key, at, value in records:
        preceding = [
            other
            for other_key, _, other in records[:at]
            if other_key == key and other is not None
        ]
        expected.append((key, at, value, sum(preceding), max(preceding, default=None)))
    assert rows(
        with_running_max(summed_df, "max", F.col("value"), *window_args)
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_tiled_join_returns_each_matching_pair_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    left = list(enumerate(["hot"] * 40 + ["cold", "left only", None]))
    right = list(enumerate(["hot"] * 25 + ["cold", "cold", None] + ["right only"] * 9))
    left_df = create_df(spark, "a int, key string", left)
    right_df = create_df(spark, "b int, key string", right)
    sides = JoinSide(left_df, "a", 8), JoinSide(right_df, "b", 4)
    expected = [
        (a, b)
        for (a, left_key), (b, right_key) in itertools.product(left, right)
        if left_key and left_key == right_key
    ]
    assert rows(tiled_join(*sides, ["key"]), "a", "b") == expected


def test_tiled_apply_splits_hot_key_across_tiles(spark):
    skewed_df = create_df(spark, "id int, key string", [(i, None) for i in range(400)])

    def count_tile_rows(left, right):
        return pa.table({"left": [left.num_rows], "right": [right.num_rows]})

    tile_sizes = rows(
        tiled_apply(
            JoinSide(skewed_df, "id", 50),
            JoinSide(skewed_df, "id", 50),
            ["key"],
            count_tile_rows,
            "left long, right long",
        )
    )
    assert sum(left * right for left, right in tile_sizes) == 400 * 400
    assert max(map(max, tile_sizes)) < 100


def test_tiled_cross_join_returns_cartesian_product(spark):
    joined_df = tiled_cross_join(
        JoinSide(spark.range(13).toDF("a"), "a", 4),
        JoinSide(spark.range(9).toDF("b"), "b", 2),
    )
    assert rows(joined_df) == list(itertools.product(range(13), range(9)))


def test_to_csv_columns_flattens_nested_columns(spark):
    nested_df = spark.sql(
        "select named_struct('Good For', named_struct('0-1', true), 'n', null) a, array(1) b, 'x\ny' c"
    )
    flat_row = columns.to_csv_columns(nested_df).first()
    assert flat_row.asDict() == {
        "a_GoodFor_0-1": "true",
        "a_n": None,
        "b": "[1]",
        "c": "x y",
    }


def test_to_csv_columns_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        columns.to_csv_columns(spark.sql("select named_struct('b', 1) a, 2 A_b"))


def test_columns_are_dropped_by_pattern(spark):
    assert columns.drop_matching_columns(
        spark.sql("select 1 type, 2 record_type, 3 id"), "type"
    ).columns == ["id"]


def metres_between(a: tuple, b: tuple) -> float:
    def to_unit_vector(position: tuple) -> tuple:
        latitude, longitude = map(math.radians, position)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6378137
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


@pytest.mark.parametrize("radius_m", [1000.0, 3_000_000.0])
def test_radius_join_handles_poles_antimeridian_and_dense_clusters(spark, radius_m):
    rng = random.Random(2)

    def generate_positions() -> list[tuple]:
        polar = [
            (rng.choice([-1, 1]) * rng.uniform(89.99, 90), rng.uniform(-180, 180))
            for _ in range(40)
        ]
        antimeridian = [
            (rng.uniform(-0.01, 0.01), rng.choice([-1, 1]) * rng.uniform(179.99, 180))
            for _ in range(40)
        ]
        return [
            (i, *position)
            for i, position in enumerate(polar + antimeridian + [(10.0, 10.0)] * 40)
        ]

    points = generate_positions()
    places = generate_positions()
    invalid_rows = [(-1, None, 0.0), (-2, 90.001, 0.0), (-3, math.nan, 10.0)]
    points_df, places_df = (
        create_df(
            spark,
            f"{name} int, latitude double, longitude double",
            valid_rows + invalid_rows,
        )
        for name, valid_rows in (("point", points), ("place", places))
    )
    joined_df = join_within_radius(
        points_df, "point", places_df, "place", radius_m, tile_rows=(16, 8)
    )
    pairs = [
        (a[0], b[0], metres_between(a[1:], b[1:]))
        for a, b in itertools.product(points, places)
    ]
    assert_same_rows(
        rows(joined_df, "point", "place", "distance_m"),
        [pair for pair in pairs if pair[2] < radius_m],
    )


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_marker_clusters_assign_nearest_leader_and_enforce_leader_spacing(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    width = 256 * 2**12
    pixels = {
        row.business_id: (
            width * (row.longitude + 180) / 360,
            width
            * (
                0.5
                - math.log(math.tan(math.radians(45 + row.latitude / 2)))
                / (2 * math.pi)
            ),
        )
        for row in read_pandas(folder, "businesses").itertuples()
        if abs(row.latitude) <= 85.05 and abs(row.longitude) <= 180
    }
    assignments = rows(marker_clusters(spark, folder))
    cluster_sizes = Counter(leader for _, leader, _ in assignments)

    assert [business for business, _, _ in assignments] == sorted(pixels)
    for business, leader, size in assignments:
        x, y = pixels[business]
        nearby_leaders = [
            other
            for other in cluster_sizes
            if abs(pixels[other][0] - x) <= 50 and abs(pixels[other][1] - y) <= 50
        ]
        assert leader == min(
            nearby_leaders, key=lambda other: (math.dist(pixels[other], (x, y)), other)
        )
        assert size == cluster_sizes[leader]
        assert business not in cluster_sizes or nearby_leaders == [business]


@pytest.mark.parametrize(
    ("largest_int", "number_type"), [(2**31 - 1, "int"), (10, "bigint")]
)
def test_row_numbers_are_contiguous_across_empty_partitions(
    spark, monkeypatch, largest_int, number_type
):
    monkeypatch.setattr("venuelens.operators.running._LARGEST_INT", largest_int)
    numbered_df = with_row_numbers(
        spark.range(0, 100, 1, 10).where("id between 15 and 32 or id > 76"), "number"
    )
    assert numbered_df.dtypes == [("id", "bigint"), ("number", number_type)]
    assert rows(numbered_df, "number", "id") == list(
        enumerate([*range(15, 33), *range(77, 100)])
    )
