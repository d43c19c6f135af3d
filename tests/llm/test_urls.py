"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_row_counts, uses_python_udf, table
from venuelens.llm import queries, urls
from venuelens.llm.boosting import BoostingConfig, Split, fit_boosted_trees
from venuelens.operators import joins
from venuelens.sources.literals import create_literal_df

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"

MATCHED_URL_CASES = [
    (
        "http://A.Example.NET/en/1?x=/de/#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    ("://example.com/de/\nx", "example.com", "/de/\nx", "example.com/de/", "block"),
    ("https://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
    ("x?u=http://a.net/b://c.org/", "a.net", "/b://c.org/", "net/", "block"),
    (
        "http://a.net/" + "long/" * 50_000,
        "a.net",
        "/" + "long/" * 50_000,
        "net/",
        "block",
    ),
]
UNMATCHED_URL_CASES = [
    ("http://example.net", "example.net", ""),
    ("http://example.net?next=/en/", "example.net", ""),
    ("http://example.net:80/en/", "example.net:80", "/en/"),
    ("http://planet/", "planet", "/"),
    ("http://example.com/de", "example.com", "/de"),
    ("example.net/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def generate_labelled_urls(n_urls, seed):
    """Generate URLs, labelled as blocked for a .bad suffix, many query parameters or a numeric name in a deep path."""
    rng, rows = random.Random(seed), []
    for _ in range(n_urls):
        suffix, depth, n_parameters = (
            rng.choice(["com", "org", "edu", "bad"]),
            rng.randint(1, 5),
            rng.randint(0, 4),
        )
        has_random_name = rng.random() < 0.4
        name = (
            str(rng.getrandbits(100))
            if has_random_name
            else "about-the-" + "very-" * rng.randint(0, 6) + "best"
        )
        query = "&".join(f"k{'abcd'[index]}=v" for index in range(n_parameters))
        url = f"https://site.{suffix}/{'dir/' * (depth - 1)}{name}?{query}"
        rows.append(
            (url, suffix == "bad" or n_parameters > 3 or has_random_name and depth > 2)
        )
    return rows


def test_applies_longest_matching_rule_and_handles_edge_cases(spark):
    cases = [
        *MATCHED_URL_CASES,
        *((*case, None, "allow") for case in UNMATCHED_URL_CASES),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    model = urls.fit_url_model(table(spark, [], LABELLED))
    result = urls.filter_urls(
        table(spark, [(i, case[0]) for i, case in rows], PAGES),
        queries.URL_RULES,
        model,
    )
    assert collect_row_counts(result.drop("block_score")) == Counter(
        (i, *case[1:]) for i, case in rows
    )
    assert (
        urls.filter_urls(table(spark, [], PAGES), queries.URL_RULES, model).collect()
        == []
    )


def test_lexical_features(spark):
    url = "http://a.b.org/x/😀12/?p=1&q=2#&z"
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    null_features, url_features = sorted(
        urls.extract_lexical_features(
            table(spark, [(1, url), (2, None)], PAGES)
        ).collect()
    )
    assert url_features[1:] == pytest.approx(
        (32, 7, 7, 3, 2, 4 / 32, entropy, 2, 7)
    ) and not any(null_features)


def test_model_classifies_unseen_urls(spark):
    train_df = table(
        spark,
        [*generate_labelled_urls(3000, 0), (None, True), ("http://a/", None)],
        LABELLED,
    )
    model = urls.fit_url_model(
        train_df, sample_urls=1000, settings=BoostingConfig(trees=5)
    )
    test_rows = generate_labelled_urls(500, 1)
    result = urls.filter_urls(
        table(spark, [(i, url) for i, (url, _) in enumerate(test_rows)], PAGES),
        [],
        model,
    )
    assert not uses_python_udf(result)
    assert (
        sum(
            (row.verdict == "block") == test_rows[row.page_id][1]
            for row in result.collect()
        )
        >= 490
    )
    assert model.affixes.agg(F.max("n")).first()[0] == 3001


def test_suffix_joins_are_broadcast_despite_high_section_cardinality(
    spark, monkeypatch
):
    page_urls = [f"http://site.com/folder{i % 20}/{i}.html" for i in range(100)]
    model = urls.fit_url_model(
        table(spark, [(url, True) for url in page_urls], LABELLED)
    )
    pages = create_literal_df(spark, list(enumerate(page_urls)), PAGES)
    expected = collect_row_counts(urls.filter_urls(pages, [], model))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        features_df = urls._with_features(
            urls._parse_urls(pages), model.affixes, model.n_affixes
        )
        assert (
            features_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("BroadcastHashJoin")
            == 2
        )
        assert collect_row_counts(
            features_df, "host_suffix_count", "file_suffix_count", "section_count"
        ) == {(100, 100, 5): 100}
        assert collect_row_counts(urls.filter_urls(pages, [], model)) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tree_uses_best_split_and_newton_step(spark):
    data = [(float(x), 1.0, x >= 10) for x in range(19)] + [
        (None, None, True),
        (3.0, 1.0, None),
    ]
    data = create_literal_df(spark, data, "x double, flat double, y boolean")
    ensemble = fit_boosted_trees(
        data, ["flat", "x"], "y", BoostingConfig(trees=1, rate=1.0)
    )
    assert ensemble == (0.0, [Split("x", 9.0, -5 / 3.5, 5 / 3.5)])
    assert fit_boosted_trees(data.filter("y"), ["x"], "y") == (math.log(21), [])


def test_model_predictions_match_training_rules(spark, medium):
    rows = queries.url_verdicts(spark, medium).collect()
    assert len(rows) == spark.read.parquet(f"{medium}/pages.parquet").count()
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all((row.block_score > 0.5) == (row.verdict == "block") for row in rows)
