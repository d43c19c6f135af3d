"""Test that query plans scale to large, skewed tables."""

import re

import pytest

from tests.support import rows, settings, get_shuffle_file_sizes
from venuelens.operators.joins import join_skewed
from venuelens.plans import evaluation, recommendations, serving, similarity, views
from venuelens.session import checkpointed, repartition_if_small
from venuelens.sources.tables import Database

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_join_with_aggregated_table_splits_skewed_partition(spark):
    events_df = checkpointed(
        spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            join_skewed(events_df, events_df.groupBy("key").count(), "key")
        )


def test_top_lists_apply_limit_before_shuffle_and_prune_columns(spark, small):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(
            recommendations.build_stored_top_lists(Database(spark, small))
        )
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
    assert "ReadSchema: struct<business_id:string,state:string>" in plan


def test_user_lookup_uses_predicate_pushdown(spark, small):
    assert "EqualTo(user_id,someone)" in get_final_plan(
        views.look_up_user(spark, small, "users", "someone")
    )


def test_published_table_lookup_reads_single_file(spark, medium, tmp_path):
    user_id = (
        recommendations.recommendations_checkin(spark, medium, tmp_path).first().user_id
    )
    for name in ("recommendations", "recommendations_checkin"):
        full_df = Database(spark, tmp_path).read(name)
        with settings(spark, LARGE_SCALE_CONF):
            user_df = views.look_up_user(spark, tmp_path, name, user_id)
        assert len(user_df.inputFiles()) == 1 < len(full_df.inputFiles())
        assert rows(user_df) == rows(full_df.filter(full_df.user_id == user_id))


def test_only_medium_sized_sources_are_repartitioned_for_parsing(spark):
    tiny_df, medium_df, huge_df = (spark.range(size) for size in (10, 10**6, 10**12))
    assert (
        repartition_if_small(tiny_df, "id") is tiny_df
        and repartition_if_small(huge_df, "id") is huge_df
    )
    assert repartition_if_small(medium_df, "id") is not medium_df


def test_results_are_unchanged_after_cache_eviction(spark, odd):
    predictions_df = evaluation.predict_holdout(spark, odd)
    expected = rows(predictions_df.select("*"))
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert rows(predictions_df.select("*")) == expected


def test_item_based_scores_are_aggregated_and_ranked_without_extra_shuffle(spark, odd):
    plan = get_final_plan(similarity.item_based_recommendations(spark, odd))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", plan)) == 1
    assert not re.search(r"hashpartitioning\(user_id#\d+, business_id", plan)


def test_clicked_weeks_prefilter_hours_and_avoid_sort_merge_join(spark):
    key_exprs = "string(id div 1680) as user_id", "string(id div 168) as business_id"
    hours_df = spark.range(168_000).selectExpr(
        *key_exprs, "int(id % 168 div 24) day", "int(id % 24) hour", "int(id) checkin"
    )
    clicks_df = spark.range(166, 170).selectExpr(*key_exprs)
    existing_files = get_shuffle_file_sizes(spark)
    with settings(spark, LARGE_SCALE_CONF):
        weeks_df = serving._get_clicked_weeks(hours_df, clicks_df)
        assert "SortMergeJoin" not in get_final_plan(weeks_df)
    assert (
        sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )
        < 50_000
    )
    assert rows(weeks_df) == [
        ("0", "0", list(range(168))),
        ("0", "1", list(range(168, 336))),
    ]


def test_clicked_weeks_are_aggregated_without_shuffle_after_join(spark):
    key_exprs = "string(id div 168) as user_id", "'b' as business_id"
    hours_df = checkpointed(
        spark.range(336).selectExpr(
            *key_exprs, "0 day", "int(id % 24) hour", "1 checkin"
        )
    )
    with settings(spark, LARGE_SCALE_CONF):
        post_join_plan, join_node, _ = get_final_plan(
            serving._get_clicked_weeks(hours_df, hours_df)
        ).partition("ShuffledHashJoin")
    assert join_node and "Exchange" not in post_join_plan
