"""Tests for integer id encoding and the train/validation/test split of the ratings."""

import math

import pytest

from tests.support import create_df, pandas_ratings, read_pandas, rows
from venuelens.operators.ratings import index_new_ids
from venuelens.plans import ratings
from venuelens.sources.tables import Database

ENTITY_KINDS = ("user", "business")


@pytest.fixture(scope="module")
def reshuffled(odd, tmp_path_factory) -> str:
    """Write the edge-case reviews deduplicated, reordered and split across several files."""
    folder = tmp_path_factory.mktemp("reshuffled")
    (folder / "reviews.parquet").mkdir()
    reviews = read_pandas(odd, "reviews")[
        ["review_id", "user_id", "business_id", "stars"]
    ].astype({"stars": "Int32"})
    reviews = reviews.drop_duplicates().sample(frac=1, random_state=0)
    for part in range(3):
        reviews[part::3].to_parquet(folder / f"reviews.parquet/{part}")
    return str(folder)


def test_every_id_gets_one_dense_index(spark, odd, tmp_path):
    ratings.build_id_maps(spark, odd, tmp_path)
    id_maps = Database(spark, tmp_path).read("id_maps").toPandas()
    reviews = read_pandas(odd, "reviews")
    for kind in ENTITY_KINDS:
        ids = id_maps[id_maps.kind == kind].set_index("id")
        assert sorted(ids.idx) == list(range(len(ids)))
        assert (
            ids.n_reviews.to_dict()
            == reviews.groupby(f"{kind}_id").review_id.nunique().to_dict()
        )


@pytest.mark.parametrize("job", [ratings.build_id_maps, ratings.split_ratings])
def test_results_are_independent_of_input_layout(spark, odd, reshuffled, job):
    assert rows(job(spark, odd)) == rows(job(spark, reshuffled))


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_incremental_load_appends_indexes_and_is_idempotent(
    spark, request, tmp_path, data
):
    folder = request.getfixturevalue(data)
    id_maps = ratings.extend_id_maps(spark, folder, tmp_path)
    reviews = read_pandas(folder, "reviews")
    for kind, ids in id_maps.toPandas().groupby("kind"):
        initial_ids = set(reviews[reviews.loaded_at < "2024-01-01"][f"{kind}_id"])
        assert sorted(ids.id) == sorted(set(reviews[f"{kind}_id"]))
        assert sorted(ids.idx) == list(range(len(ids)))
        assert (
            set(ids[ids.load_no == 1].id)
            == set(ids[ids.idx < len(initial_ids)].id)
            == initial_ids
            != set(ids.id)
        )

    rerun_id_maps = ratings.add_load(
        Database(spark, tmp_path),
        "growing_id_maps",
        Database(spark, folder).read("reviews"),
        2,
    )
    assert rows(rerun_id_maps) == rows(id_maps)


def test_new_indexes_start_after_max_index_when_id_map_has_gaps(spark):
    id_maps = create_df(
        spark,
        "kind string, id string, idx int",
        [("user", "hot", 0), ("user", "old", 2)],
    )
    incoming_ids = create_df(
        spark,
        "kind string, id string",
        [("user", "old"), ("user", "new"), ("business", "old")],
    )
    assert rows(index_new_ids(id_maps, incoming_ids)) == [
        ("business", "old", 0),
        ("user", "new", 3),
    ]


def test_encoded_ratings_decode_to_original_ids(spark, odd, tmp_path):
    decoded = ratings.encode_ratings(spark, odd, tmp_path)
    columns = ["review_id", "user_id", "business_id", "stars"]
    assert rows(decoded, *columns) == sorted(
        pandas_ratings(odd)[columns].itertuples(index=False)
    )
    for kind in ENTITY_KINDS:
        indexes = [
            index
            for index, _ in rows(decoded.select(f"{kind}_idx", f"{kind}_id").distinct())
        ]
        assert indexes == list(range(len(indexes)))
    assert Database(spark, tmp_path).names() == ["encoded_ratings", "rating_id_maps"]


def test_split_ratios_hold_overall_by_stars_and_for_most_rated_business(
    spark, medium, tmp_path
):
    split = ratings.split_ratings(spark, medium, tmp_path).toPandas()
    assert sorted(split.review_id) == sorted(pandas_ratings(medium).review_id)
    most_rated = split[split.business_id == split.business_id.mode()[0]]
    for group in [
        split,
        most_rated,
        *[star_group for _, star_group in split.groupby("stars")],
    ]:
        expected_ratios = pytest.approx(
            {"train": 0.6, "validation": 0.2, "test": 0.2},
            abs=2 / math.sqrt(len(group)),
        )
        assert group.subset.value_counts(normalize=True).to_dict() == expected_ratios
    assert len(list(tmp_path.glob("rating_subsets/*/subset=*"))) == 3
