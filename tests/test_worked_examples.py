"""Test each job on a small synthetic dataset against hand-computed results."""

import hashlib
import json
import math
import shutil
from collections import Counter
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, rows, write_table
from venuelens.plans import (
    audits,
    exports,
    loads,
    maps,
    pages,
    ratings,
    recommendations,
    serving,
    similarity,
)
from venuelens.schemas import SCHEMAS

REVIEW_HEADER = (
    "stars,review_id,user_id,business_id,votes_cool,votes_funny,votes_useful,date"
)


def write(folder, name: str, records: list[tuple]) -> str:
    """Write a table from tuples that map to the leading columns of its schema."""
    column_names = StructType.fromDDL(SCHEMAS[name]).names
    return write_table(
        folder,
        name,
        [dict(zip(column_names, record, strict=False)) for record in records],
    )


def write_csv_lines(folder, dataset: str, header: str, *lines: str) -> str:
    return write(
        folder,
        "csv_lines",
        [
            (line_id, dataset, "f.csv", header, line)
            for line_id, line in enumerate(lines)
        ],
    )


def write_json_lines(folder, dataset: str, *lines: str) -> str:
    return write(
        folder,
        "json_lines",
        [(line_id, dataset, None, line) for line_id, line in enumerate(lines)],
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> str:
    """Write the sample site tables and return their folder.

    ON has 101 businesses and a +3 hour offset. AZ has exactly 100, too few to qualify for check-ins.

    Ada's top score is o50, followed by 21 tied ON businesses and one with a null state. Bo has scores only in AZ,
    and Cy has none for a known business.
    """
    folder = tmp_path_factory.mktemp("site")
    detailed_businesses = [
        ("o00", "Inn", "1 Main\nSt", "Town", "ON", 10.0, 179.0, 4.0, 7, True),
        ("o01", "inn", None, None, "ON", -5.0, -179.0, 3.5),
        ("o50", "Inn", None, None, "ON", 91.0, 0.0),
        ("nowhere", None, None, None, None, 0.0, 0.0),
    ]
    filler_businesses = [
        (f"o{i:02}", None, None, None, "ON")
        for i in (*range(2, 50), *range(51, 100), 999)
    ]
    filler_businesses += [(f"a{i:02}", None, None, None, "AZ") for i in range(100)]
    write(folder, "businesses", detailed_businesses + filler_businesses)
    write(folder, "users", [("ada", "Ada"), ("bo", "Bo"), ("cy", "Cy")])
    scores = [("ada", f"o{i:02}", 3) for i in range(21)] + [
        ("ada", "o50", 5),
        ("ada", "nowhere", 1),
    ]
    write(
        folder,
        "stored_scores",
        [*scores, ("bo", "a00", 2), ("cy", "gone", 5), ("stranger", "o00", 5)],
    )
    grid = {
        "business_id": "o00",
        "checkin_info_22_6": 4,
        "checkin_info_0_0": 0,
        "checkin_info_5_2": 4,
    }
    grids = [
        grid,
        grid,
        {"business_id": "o20"},
        {"business_id": "a00", "checkin_info_0_0": 1},
    ]
    write_table(folder, "checkin_grids", grids)
    requests = [
        ("ada", None, "o00"),
        ("ada", "AZ", "o20"),
        ("bo", "AZ", "a00"),
        ("cy",),
        ("Ada",),
        ("",),
        (None,),
    ]
    write(
        folder,
        "page_requests",
        [(request_id, None, *request) for request_id, request in enumerate(requests)]
        * 2,
    )
    reviews = [
        ("r1", "ada", "o00", 5),
        ("r2", "ada", "o00", 3),
        ("r3", "ada", "o01", 2),
        ("r4", "cy", "gone", 1),
    ]
    return write(
        folder,
        "reviews",
        [*reviews, reviews[0], ("r5", "bo", "a00", None), ("r6", "Zed", "o00", 1)],
    )


ADA_RECOMMENDATIONS = ["o50", *(f"o{i:02}" for i in range(19))]
LOCAL_WEEK = [4 if slot in (1, 56) else 0 for slot in range(168)]


def test_tie_at_rank_20_is_broken_by_smallest_id(spark, site):
    served_df = pages.serve_recommendations(spark, site)
    expected = [
        (0, rn, business) for rn, business in enumerate(ADA_RECOMMENDATIONS, 1)
    ] + [(2, 1, "a00")]
    assert rows(served_df, "request_id", "rn", "business_id") == expected
    assert rows(served_df)[0] == (
        0,
        "o00",
        2,
        "Inn",
        7,
        "ON",
        "1 Main\nSt",
        True,
        "Town",
        4.0,
        10.0,
        179.0,
    )


def test_checkin_series_requires_recommended_business_in_state_with_over_100_businesses(
    spark, site
):
    expected = [
        (0, "o00", *divmod(slot, 24), count) for slot, count in enumerate(LOCAL_WEEK)
    ]
    assert rows(pages.serve_checkin_series(spark, site)) == expected


def test_published_pages(spark, site):
    error_outcomes = enumerate(
        [
            "no_checkins",
            "no_recommendations",
            "unknown_user",
            "invalid_id",
            "invalid_id",
        ],
        2,
    )
    assert rows(serving.serve_published_pages(spark, site)) == [
        (0, "ok", "Ada", ADA_RECOMMENDATIONS, LOCAL_WEEK),
        (1, "ok", "Ada", [], None),
        *(
            (request_id, outcome, None, None, None)
            for request_id, outcome in error_outcomes
        ),
    ]


def test_unmatched_entries_and_weeks_are_filtered_before_join(spark, site):
    with mock.patch.object(recommendations, "publish_checkins") as mock_publish:
        recommendations.recommendations_checkin(spark, site)
    entries_df, weeks_df, _ = mock_publish.call_args.args
    assert (
        rows(entries_df, "business_id") == rows(weeks_df, "business_id") == [("o00",)]
    )


def test_unrequested_top_lists_still_determine_outcomes_and_charts(
    spark, site, tmp_path
):
    """Ada requests AZ but clicks an ON business. Bo's only list is for the null state. Every request is duplicated."""
    folder = shutil.copytree(site, tmp_path / "site")
    write(folder, "stored_scores", [("ada", "o00", 3), ("bo", "nowhere", 1)])
    write(
        folder,
        "page_requests",
        [(0, None, "ada", "AZ", "o00"), (1, None, "bo"), (2, None, None, "", "o00")]
        * 2,
    )
    expected = [
        (0, "ok", "Ada", [], LOCAL_WEEK),
        (1, "no_checkins", *[None] * 3),
        (2, "invalid_id", *[None] * 3),
    ]
    assert rows(serving.serve_published_pages(spark, folder)) == expected


def test_empty_grids_and_requests_produce_no_pages(spark, site, tmp_path):
    folder = shutil.copytree(site, tmp_path / "site")
    for name in ("checkin_grids", "page_requests"):
        write(folder, name, [])
    assert rows(serving.serve_published_pages(spark, folder)) == []


def test_page_availability(spark, site):
    expected = [
        ("ada", 21, 1, "ok"),
        ("bo", 1, 0, "no_checkins"),
        ("cy", 0, 0, "no_recommendations"),
    ]
    assert rows(pages.page_availability(spark, site)) == expected


def test_exported_checkins(spark, site):
    [(user, n_businesses, payload)] = rows(pages.export_user_checkins(spark, site))
    assert (user, n_businesses, json.loads(payload)) == ("ada", 1, {"o00": LOCAL_WEEK})


def test_markers_require_valid_coordinates(spark, site):
    assert rows(pages.recommendation_markers(spark, site)) == [
        ("ada", "nowhere", None, 0.0, 0.0, " - ", "\nRating:\nAddress:"),
        (
            "ada",
            "o00",
            "ON",
            10.0,
            179.0,
            "Inn - 4",
            "Inn\nRating:4\nAddress:1 Main\nSt",
        ),
        ("ada", "o01", "ON", -5.0, -179.0, "inn - 3.5", "inn\nRating:3.5\nAddress:"),
    ]


def test_chart_labels_are_deduplicated_by_business_name(spark, site):
    expected = [
        ("ada", None, 1, [], None),
        ("ada", "ON", 20, ["Inn", "inn"], 4.0),
        ("bo", "AZ", 1, [], None),
    ]
    assert rows(pages.rating_chart_axes(spark, site)) == expected


def test_map_views_use_default_centres(spark, site):
    assert rows(pages.state_map_views(spark, site)) == [
        ("ada", None, None, None, 1, 0.0, 0.0, 0.0, 0.0),
        ("ada", "ON", 43.463111971, -80.526572458, 2, -5.0, 10.0, -179.0, 179.0),
        ("bo", "AZ", 33.6392, -111.88148, 0, None, None, None, None),
    ]
    centres = rows(pages.default_map_centres(spark, site))
    assert len(centres) == 12
    assert centres[:3] == [
        (None, 1, None, None),
        ("AZ", 100, 33.6392, -111.88148),
        ("BW", 0, 48.9917, 8.37562),
    ]


def test_reach_counts_only_known_users(spark, site):
    reach = {
        business: rest
        for business, *rest in rows(recommendations.recommendation_reach(spark, site))
    }
    assert len(reach) == 202 and [
        reach[business] for business in ("o00", "o19", "o50", "o99", "nowhere")
    ] == [
        ["ON", 1, 1, 0, 2.0],
        ["ON", 1, 0, 0, None],
        ["ON", 1, 1, 1, 1.0],
        ["ON", 0, 0, 0, None],
        [None, 1, 1, 1, 1.0],
    ]


def test_denormalised_scores_are_not_limited_to_top_n(spark, site):
    score_rows = rows(recommendations.denormalise_scores(spark, site))
    assert Counter(row[0] for row in score_rows) == {"ada": 23, "bo": 1}
    assert score_rows[1] == (
        "ada",
        "o00",
        "Town",
        "1 Main\nSt",
        10.0,
        179.0,
        "Inn",
        True,
        7,
        4.0,
        "ON",
        "Ada",
        Decimal(3),
    )


def test_rmse_counts_each_rating_of_same_user_business_pair(spark, site):
    expected = [
        ("all", None, 4, math.sqrt(21 / 4), 7 / 4),
        ("state", None, 1, 4.0, 4.0),
    ]
    expected.append(("state", "ON", 3, math.sqrt(5 / 3), 1.0))
    assert_same_rows(rows(audits.stored_score_rmse(spark, site)), expected)


def test_top_list_quality(spark, site):
    assert rows(audits.top_list_quality(spark, site)) == [
        (None, 1, 1, 1, 1.0, 0, None, None),
        ("AZ", 1, 1, 1, 0.01, 0, None, None),
        ("ON", 1, 20, 20, 20 / 101, 2, 3.0, 0.5),
    ]


def test_user_sampling_orders_by_code_point_and_requires_non_null_stars(spark, site):
    expected = [
        ("Zed", None, None, 1, 1),
        ("ada", "Ada", None, 3, 2),
        ("cy", "Cy", None, 1, 1),
    ]
    assert rows(ratings.sample_scoring_users(spark, site)) == expected
    assert rows(ratings.sample_scoring_users(spark, site, 1)) == expected[:1]


def test_id_maps_assign_reviews_without_load_timestamp_to_second_load(spark, site):
    counts_df = ratings.extend_id_maps(spark, site).groupBy("kind", "load_no").count()
    assert rows(counts_df) == [("business", 2, 4), ("user", 2, 4)]


def test_discovered_columns(spark, tmp_path):
    lines = (
        '{"a": {"b c": 1, "none": {}}, "A_bc": [{"x": 1}]}',
        '{"a": null, "a.b c": "x"}',
        '{"a": true}',
        "[1]",
        "{",
    )
    assert rows(
        exports.discover_json_columns(spark, write_json_lines(tmp_path, "d", *lines))
    ) == [
        ("d", "A_bc", "A_bc", 1, "list", True),
        ("d", "a", "a", 2, "boolean,null", False),
        ("d", "a.b c", "a_bc", 2, "number,string", True),
    ]


def test_attributes_with_mismatched_types_are_null(spark, tmp_path):
    attributes = {
        "Price Range": 2,
        "Good For Kids": True,
        "Parking": {"lot": False},
        "Diet": {"menu": {"dishes": 9}},
    }
    valid_record = {
        "business_id": "b",
        "attributes": attributes,
        "hours": {"Monday": {"open": "8:00"}},
        "categories": [1, []],
    }
    invalid_attributes = {
        "Price Range": "2",
        "good for kids": True,
        "Parking": True,
        "Diet": {"menu": {"dishes": 2**31}},
    }
    lines = map(
        json.dumps,
        [
            valid_record,
            {
                "business_id": 1,
                "attributes": invalid_attributes,
                "hours": [],
                "categories": "x",
            },
            [],
        ],
    )
    expected = [(0, "b", 2, True, False, 9, "8:00", 2), (1, *[None] * 7)]
    assert (
        rows(
            exports.business_attributes(
                spark, write_json_lines(tmp_path, "business", *lines)
            )
        )
        == expected
    )


def test_business_export_preserves_ids_exactly(spark, tmp_path):
    business_ids = ["a\nb", "a b", "a%0Ab+"]
    details = (' "x",\\ ', "1\r\n2", None, "É", 0.1, None, 4.5, 3, True)
    write(tmp_path, "businesses", [(business, *details) for business in business_ids])
    expected = [
        (business, ' "x",\\ ', "1  2", "", "É", "true", 0.1, None, 4.5, 3)
        for business in business_ids
    ]
    assert rows(exports.export_businesses_csv(spark, tmp_path)) == expected


def test_rejected_review_does_not_overwrite_valid_review(spark, tmp_path):
    invalid_lines = "3.0,r,u,b,0,0,0,x", "3,r,,b,0,0,0,x", "3,r,u,b,0,0,0"
    lines = "1,r,u,b,0,0,0,old", " +9 ,r,u,b,1,2,-3,", *invalid_lines, "2,R,u,b,0,0,0,x"
    loaded_rows = [("R", "u", "b", 2, "x", 0, 0, 0), ("r", "u", "b", 9, None, 1, 2, -3)]
    assert (
        rows(
            loads.load_reviews(
                spark, write_csv_lines(tmp_path, "review", REVIEW_HEADER, *lines)
            )
        )
        == loaded_rows
    )
    write(
        tmp_path,
        "reviews",
        [("r", "x", "x", 1, "stored"), ("s", "u", "b", 5), ("s", "u", "b", 5)],
    )
    expected = [
        (*loaded_rows[0], "inserted"),
        (*loaded_rows[1], "updated"),
        ("s", "u", "b", 5, *[None] * 4, "kept"),
    ]
    assert rows(loads.merge_review_deliveries(spark, tmp_path)) == expected


def test_load_and_merge_business_deliveries(spark, tmp_path):
    lines = (
        'b," A, ""B"" ",1,TRUE,1e1,-.5, 4 ',
        "b,late,1,true,NaN,1,1",
        "c,,2,yes,0,0,0",
        "d,x,1,true,1e999,0,0",
    )
    write_csv_lines(
        tmp_path,
        "business",
        "business_id,name,review_count,open,latitude,longitude,stars",
        *lines,
    )
    assert rows(loads.load_businesses(spark, tmp_path)) == [
        ("b", ' A, "B" ', 1, None, None, True, None, 10.0, -0.5, 4.0),
        ("c", None, 2, None, None, None, None, 0.0, 0.0, 0.0),
    ]
    merged_df = loads.merge_business_deliveries(
        spark, write(tmp_path, "businesses", [("c", "old"), ("d", "old")])
    )
    expected = [
        ("b", ' A, "B" ', "inserted"),
        ("c", None, "updated"),
        ("d", "old", "kept"),
    ]
    assert rows(merged_df, "business_id", "name", "origin") == expected


def test_checkin_counts_are_truncated_toward_zero_without_float_rounding(
    spark, tmp_path
):
    valid_counts = {
        "3.0": 3,
        "-2.7": -2,
        "2.99999999999999999": 2,
        "2147483647.9999999": 2147483647,
        " +.25e2 ": 25,
    }
    valid_counts |= {
        "-2147483648.9": -2147483648,
        "0e999999999999": 0,
        "7e-999999999999": 0,
    }
    valid_counts |= {"0012E3": 12_000, "-0.001e3": -1}
    lines = [
        f"b,9,99,{count}"
        for count in [*valid_counts, "3.0", "2147483648", "1e999999999999", "", "many"]
    ]
    loaded_df = loads.load_checkins(
        spark,
        write_csv_lines(tmp_path, "checkin", "business_id,day,hour,checkin", *lines),
    )
    assert rows(loaded_df, "line_id", "checkin") == list(
        enumerate([*valid_counts.values(), 3])
    )
    assert loaded_df.select("id").distinct().count() == len(valid_counts) + 1


def test_delivered_checkins_are_joined_to_recommendations_by_business(spark, tmp_path):
    write_csv_lines(
        tmp_path,
        "checkin",
        "business_id,day,hour,checkin",
        "b,0,1,2.5",
        "b,0,1,2.5",
        "b,0,x,1",
        "other,0,1,1",
    )
    write(tmp_path, "businesses", [("b", "Inn", None, None, "ON"), ("bare",)])
    write(tmp_path, "users", [("u", "Ada")])
    write(tmp_path, "stored_scores", [("u", "b", 4), ("u", "bare", 5)])
    expected = [
        ("u", line_id, "b", "Inn", "ON", "Ada", Decimal(4), 0, 1, 2)
        for line_id in (0, 1)
    ]
    assert (
        rows(recommendations.publish_delivered_checkins(spark, tmp_path, tmp_path))
        == expected
    )
    page_df = serving.serve_pages(
        spark, write(tmp_path, "page_requests", [(1, None, "u", None, "b")]), tmp_path
    )
    assert rows(page_df) == [(1, "ok", "Ada", ["b"], [0, 4, *[0] * 166])]


def test_bounding_boxes_do_not_wrap_at_antimeridian(spark, tmp_path):
    write_csv_lines(
        tmp_path,
        "points",
        "id, lat,lon",
        "a, 1 ,179,extra",
        "b,-2,-179",
        "b,-2,-179",
        "c,91,0",
        'd"x,5,5',
    )
    corners = [
        ("NE", 1.0, 179.0),
        ("SE", -2.0, 179.0),
        ("SW", -2.0, -179.0),
        ("NW", 1.0, -179.0),
    ]
    expected = [("f.csv", i, *corner, 3) for i, corner in enumerate(corners, 1)]
    assert rows(maps.map_point_bounds(spark, tmp_path)) == expected


def test_markers_are_clustered_into_50_pixel_grid_cells(spark, tmp_path):
    positions = [(0.0, 0.0), (0.0, 0.0), (0.0, 30.0), (85.06, 0.0)]
    write(
        tmp_path,
        "businesses",
        [(str(i), *[None] * 4, *position) for i, position in enumerate(positions)],
    )
    write_csv_lines(
        tmp_path, "points", "lat,lon", *(f"{lat},{lon}" for lat, lon in positions)
    )
    expected = [
        (0, 2, 2, 3, 0.0, 10.0),
        (1, 5, 5, 3, 0.0, 10.0),
        (2, 10, 10, 2, 0.0, 0.0),
        (2, 11, 10, 1, 0.0, 30.0),
    ]
    clusters = rows(maps.business_grid_clusters(spark, tmp_path))
    assert clusters[:4] == expected and len(clusters) == 2 + 2 * 19
    assert rows(maps.map_point_clusters(spark, tmp_path).drop("file_name")) == clusters


def test_favourite_passes_require_distance_under_one_kilometre(spark, tmp_path):
    home = {"name": "Home", "latitude": 0.0, "longitude": 0.0}
    degrees_per_metre = math.degrees(1 / 6378137)
    write(
        tmp_path,
        "users",
        [("u", None, None, [home, {"name": "Unplaced"}, home]), ("v", None, None, [])],
    )
    pings = [
        (day, "u", datetime(2024, 6, day), None, distance_m * degrees_per_metre, 0.0)
        for day, distance_m in enumerate([999, 10, 1001], 1)
    ]
    write(
        tmp_path,
        "pings",
        [*pings, pings[0], (9, "v", datetime(2024, 6, 9), None, 0.0, 0.0)],
    )
    home_stats = ("Home", 2, datetime(2024, 6, 1), datetime(2024, 6, 2), 10.0)
    expected = [
        ("u", 0, *home_stats),
        ("u", 1, "Unplaced", 0, None, None, None),
        ("u", 2, *home_stats),
    ]
    assert_same_rows(rows(maps.favourite_passes(spark, tmp_path)), expected)


@pytest.fixture(scope="module")
def tastes(spark, tmp_path_factory) -> str:
    """Write the reviews and businesses for the similarity tests and return their folder.

    Three users rate a, b and c, giving vectors with L2 norms 3, 3 and 6. Two of them also rate d, and a fourth user
    rates only a.
    """
    rating_vectors = {"a": (1, 2, 2, 5), "b": (2, 1, 2), "c": (2, 4, 4), "d": (5, 5)}
    rating_rows = [
        (f"u{user}", business, stars)
        for business, vector in rating_vectors.items()
        for user, stars in enumerate(vector)
    ]
    train_ids = [
        review_id for review_id in map(str, range(100)) if assign_fold(review_id) <= 5
    ]
    reviews = [(train_ids[i], *rating) for i, rating in enumerate(rating_rows)]
    folder = write(tmp_path_factory.mktemp("tastes"), "reviews", reviews * 2)
    return write(
        folder,
        "businesses",
        [("a", "A", None, None, "ON"), ("b", "B", None, None, "ON"), ("c", "C")],
    )


def assign_fold(review_id: str) -> int:
    return int(hashlib.md5(review_id.encode()).hexdigest()[:8], 16) % 10


def test_similarity_uses_only_common_raters_and_requires_at_least_three(spark, tastes):
    expected = [("a", "b", 3, 8 / 9), ("a", "c", 3, 1.0), ("b", "c", 3, 8 / 9)]
    assert_same_rows(rows(similarity.item_similarity(spark, tastes)), expected)


def test_similar_businesses_are_limited_to_same_state(spark, tastes):
    expected = [("a", "b", 1, "B", 3, 0.888889), ("b", "a", 1, "A", 3, 0.888889)]
    assert rows(similarity.similar_businesses(spark, tastes)) == expected


def test_only_unrated_neighbours_are_recommended(spark, tastes):
    expected = [("u3", "b", 2, 1, 4.444445), ("u3", "c", 1, 1, 5.0)]
    assert rows(similarity.item_based_recommendations(spark, tastes)) == expected


def test_prediction_is_item_mean_adjusted_by_neighbour_deviations(
    spark, tastes, tmp_path
):
    holdout_ids = sorted(
        review_id for review_id in map(str, range(100)) if assign_fold(review_id) >= 8
    )
    holdout_reviews = [
        (holdout_ids[0], "u3", "b", 4),
        (holdout_ids[1], "new", "c", 1),
        (holdout_ids[2], "u3", "unrated", 1),
    ]
    write(
        tmp_path,
        "reviews",
        [row[:4] for row in rows(spark.read.parquet(f"{tastes}/reviews.parquet"))]
        + holdout_reviews,
    )
    expected = [
        (holdout_ids[0], 4, 1, 5 / 3 + (5 - 2.5)),
        (holdout_ids[1], 1, 0, 10 / 3),
    ]
    assert_same_rows(rows(similarity.item_based_predictions(spark, tmp_path)), expected)
