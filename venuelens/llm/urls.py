"""URL filtering in pure Spark SQL: explicit rules first, falling back to boosted trees on lexical features."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.batches import sanitize_text
from venuelens.llm.boosting import BoostingConfig, BoostedTrees, fit_boosted_trees
from venuelens.operators.joins import broadcast_if_small
from venuelens.session import checkpointed

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_CHAR_FREQUENCIES_SQL = "transform(array_distinct(split(url, '')), c -> 1 - length(replace(url, c)) / length(url))"

# Lexical features, as SQL expressions over url, host, path and query.
_FEATURE_EXPRS = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"if(url = '', 0, aggregate({_CHAR_FREQUENCIES_SQL}, 0D, (bits, share) -> bits - share * log2(share)))",
    "n_parameters": "regexp_count(query, '[^&;]+')",
    "query_length": "length(query)",
}

# URL parts encoded by their count and block rate in the labelled data: the host suffix, the file extension and the
# top-level directory.
_AFFIX_EXPRS = {
    "host_suffix": "regexp_extract(host, '[.]([^.:]*)(:[0-9]*)?$')",
    "file_suffix": "lower(regexp_extract(path, '[.]([^./]*)$'))",
    "section": "regexp_extract(path, '^/([^/]*)/')",
}

# Rarer affixes are treated as unseen, because their block rate would leak a training row's own label.
_MIN_AFFIX_COUNT = 3


class Rule(NamedTuple):
    """An allow or block rule that matches URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """The boosted trees, the checkpointed affix statistics, and the number of affixes of each kind."""

    forest: BoostedTrees
    affixes: DataFrame
    n_affixes: dict[str, int]


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each URL, returning page_id, host, path, rule, verdict and block_score (the model's block probability).

    The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches, the URL is blocked
    when its score exceeds 0.5. The host runs from the first '://' to the next '/', '?' or '#', with A-Z lower-cased.
    The path follows it, up to '?' or '#'. Both are empty if the URL is null or has no '://'.

    Each input row produces one output row, including duplicates and rows with a null id. Other columns are ignored,
    and empty input produces empty output.
    """
    parsed = _parse_urls(
        pages.select(
            F.col(id_column).alias("page_id"), sanitize_text(url_column).alias("url")
        )
    )
    scored = _with_features(parsed, model.affixes, model.n_affixes).withColumns(
        {"fit": _match_longest_rule(rules), "block_score": model.forest.probability()}
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "block_score"
    )


def label_by_rules(
    pages: DataFrame, rules: Sequence[Rule], url_column: str = "url"
) -> DataFrame:
    """Return url and blocked for the URLs that match a rule, as training data when no other labels are available."""
    with_matches = _parse_urls(
        pages.select(sanitize_text(url_column).alias("url"))
    ).withColumn("fit", _match_longest_rule(rules))
    return with_matches.select(
        "url", (F.col("fit.verdict") == BLOCK).alias("blocked")
    ).dropna()


def fit_url_model(
    labelled: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    sample_urls: int = 20_000,
    settings: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Compute affix statistics over all labelled URLs, and fit the trees on at most ``sample_urls`` distinct ones.

    Rows with a null label are dropped. A model trained without any labels allows every URL.
    """
    examples = labelled.select(
        sanitize_text(url_column).alias("url"),
        F.col(label_column).cast("boolean").alias("blocked"),
    ).dropna()
    keys_by_kind = F.create_map(
        *[part for name in _AFFIX_EXPRS for part in (F.lit(name), _affix_key(name))]
    )
    affix_keys = _parse_urls(examples).select(
        "blocked", F.explode(keys_by_kind).alias("kind", "affix")
    )
    affixes = affix_keys.groupBy("kind", "affix").agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked")
    )
    affixes = checkpointed(affixes.filter(F.col("n") >= _MIN_AFFIX_COUNT))
    n_affixes = dict(affixes.groupBy("kind").count().collect())
    sample = (
        examples.distinct()
        .orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(sample_urls)
    )
    features = [
        *_FEATURE_EXPRS,
        *(
            f"{name}_{statistic}"
            for name in _AFFIX_EXPRS
            for statistic in ("count", "block_rate")
        ),
    ]
    training = checkpointed(
        _with_features(_parse_urls(sample), affixes, n_affixes).select(
            *features, "blocked"
        )
    )
    return UrlModel(
        fit_boosted_trees(training, features, "blocked", settings), affixes, n_affixes
    )


def extract_lexical_features(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Return url (empty if null) and the features that need no affix statistics. Entropy is in bits per character."""
    parsed = _parse_urls(pages.select(sanitize_text(url_column).alias("url")))
    return parsed.selectExpr(
        "url", *[f"{sql} AS {name}" for name, sql in _FEATURE_EXPRS.items()]
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    host, path, query = (
        F.regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": host, "path": path, "query": query})


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct of rule and verdict, or null if none matches."""
    candidates = [F.lit(None).cast("struct<rule string, verdict string>")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict}")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(*candidates)


def _affix_key(name: str) -> Column:
    return F.xxhash64(F.lit(name), F.expr(_AFFIX_EXPRS[name]))


def _with_features(
    parsed: DataFrame, affixes: DataFrame, n_affixes: dict[str, int]
) -> DataFrame:
    """Add the lexical and affix features.

    Broadcasting is decided per affix kind, so that high-cardinality top-level directories do not force a skewed
    shuffle join on a few hot suffixes.
    """
    df = parsed.withColumns({name: F.expr(sql) for name, sql in _FEATURE_EXPRS.items()})
    n = F.zeroifnull("n")
    n_blocked = F.zeroifnull("n_blocked")
    for name in _AFFIX_EXPRS:
        kind_stats = broadcast_if_small(
            affixes.filter(F.col("kind") == name).drop("kind"), n_affixes.get(name, 0)
        )
        df = df.withColumn("affix", _affix_key(name)).join(kind_stats, "affix", "left")
        df = df.withColumns(
            {f"{name}_count": n, f"{name}_block_rate": (n_blocked + 1) / (n + 2)}
        )
        df = df.drop("affix", "n", "n_blocked")
    return df
