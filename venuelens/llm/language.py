"""Language identification with a byte-level bidirectional recurrent network (``byte_gru``).

The network is trained on a bounded sample. Inference runs map-side on every byte of every text, and a document's
probabilities are the mean of its per-byte probabilities. No text is shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.batches import text_udf, sanitize_text
from venuelens.llm.byte_gru import (
    WINDOW_BYTES,
    Network,
    pooled_probabilities,
    to_windows,
    train,
)
from venuelens.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

_MAX_LANGUAGES = 10_000
_WINDOWS_PER_DOCUMENT = 4
_RANDOM_RANGE = 1 << 53


class LanguageModel(NamedTuple):
    """Sorted language labels and their classifier. Without training data, the list is empty and the network is None."""

    languages: list[str]
    network: Network | None


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    sample_documents: int = 4000,
    hidden_size: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most ``sample_documents`` rows, roughly balanced across languages, using four windows per row.

    Rows with a null label or no letters are ignored. The id is used only for sampling, and the sample is independent
    of partitioning. Increase ``hidden_size`` and ``steps`` for many or closely related languages.
    """
    labelled_docs = docs.select(
        F.col(id_column).alias("id"),
        F.col(label).cast("string").alias("lang"),
        sanitize_text(text),
    )
    labelled_docs = labelled_docs.toDF("id", "lang", "text").filter(
        F.col("lang").isNotNull()
    )
    language_counts = dict(
        labelled_docs.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"{label} has over {_MAX_LANGUAGES} values, so it cannot be a column of languages"
        )
    sample = (
        _stratified_sample(
            labelled_docs.filter(_has_letter("text")),
            language_counts,
            sample_documents,
            seed,
        ).collect()
        if language_counts
        else []
    )
    languages = sorted({row.lang for row in sample})
    if not languages:
        return LanguageModel([], None)
    windows, _ = to_windows([bytes(window) for row in sample for window in row.windows])
    class_ids = np.repeat(
        [languages.index(row.lang) for row in sample], _WINDOWS_PER_DOCUMENT
    )
    return LanguageModel(languages, train(windows, class_ids, hidden_size, steps, seed))


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of lang_pred, the text's most likely language, and score, its probability to six decimal places.

    Ties go to the language that sorts first. The result is 'und' with a score of 0 if the text is null or has no
    letters, or if the model is untrained.
    """
    languages, network = model
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not languages:
        return undetermined

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = pooled_probabilities(network, texts.to_pylist())
        predicted_languages = pa.array(languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_languages, probabilities.max(axis=1).round(6).clip(0, 1)],
            ["lang_pred", "score"],
        )

    prediction = text_udf(lambda: predict, "struct<lang_pred string, score double>")(
        sanitize_text(text).cast("binary")
    )
    return F.when(_has_letter(text), prediction).otherwise(undetermined)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    wanted: Sequence[str] | None = None,
    min_score: float = 0.4,
    short_bytes: int = WINDOW_BYTES,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language (default: any trained one) with at least ``min_score``.

    Rows are returned unchanged, and duplicates are kept or dropped together. Texts that are null or have no letters are
    dropped. The default threshold tolerates long quotations in another language. Texts under ``short_bytes`` are
    filtered on predicted language alone, since a word or two can be valid in several languages. An untrained model
    keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(_has_letter(text))
    wanted = (
        [language for language in model.languages if language != UNDETERMINED]
        if wanted is None
        else list(wanted)
    )
    threshold = (
        F.when(F.octet_length(text) < short_bytes, 0.0)
        .otherwise(min_score)
        .alias("needed")
    )
    scored_docs = docs.select(
        F.struct("*").alias("row"),
        identify_language(text, model).alias("found"),
        threshold,
    )
    return (
        scored_docs.filter(F.col("found.lang_pred").isin(wanted))
        .filter("found.score >= needed")
        .select("row.*")
    )


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _stratified_sample(
    docs: DataFrame, language_counts: dict[str, int], n_rows: int, seed: int
) -> DataFrame:
    """Sample the rows with the lowest pseudo-random rank within their language. Only candidate rows are shuffled."""
    stratum_size = F.create_map(
        *[F.lit(item) for entry in language_counts.items() for item in entry]
    )[F.col("lang")]
    row_hash = F.xxhash64(F.lit(seed), "id", "text")
    candidates = docs.select(
        "lang", F.col("text").cast("binary").alias("bytes"), row_hash.alias("draw")
    )
    candidates = candidates.withColumn(
        "place", F.pmod("draw", F.lit(_RANDOM_RANGE)) / _RANDOM_RANGE * stratum_size
    ).filter(F.col("place") < n_rows)
    n_starts = F.greatest(F.length("bytes") - WINDOW_BYTES + 1, F.lit(1))
    starts = [
        F.pmod(F.hash("draw", F.lit(index)), n_starts) + 1
        for index in range(_WINDOWS_PER_DOCUMENT)
    ]
    windows = F.array(
        *[F.substring("bytes", start, WINDOW_BYTES) for start in starts]
    ).alias("windows")
    return (
        candidates.select("place", "lang", windows)
        .distinct()
        .orderBy("place", "lang")
        .limit(n_rows)
    )
