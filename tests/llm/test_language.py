import zlib

import numpy as np
import pytest

from tests.llm.support import collect_row_counts, generate_text, table
from venuelens.llm import byte_gru, queries
from venuelens.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"ab": "ka to mi re", "cd": "ko ta me ri", "ef": "žu šý čá ňó"}


def generate_corpus(n_docs, first_seed=0):
    languages = list(SYLLABLES)
    seeds = range(first_seed, first_seed + n_docs)
    return [
        (
            seed,
            generate_text(30, seed, SYLLABLES[languages[seed % 3]]),
            languages[seed % 3],
        )
        for seed in seeds
    ]


def predict_languages(spark, texts, model):
    predictions = table(spark, list(enumerate(texts))).select(
        "doc_id", identify_language("text", model)
    )
    return [tuple(prediction) for _, prediction in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "ab"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        (None, "ka", "ab"),
        (None, "ka", "ab"),
    ]
    return fit_language_model(
        table(spark, generate_corpus(150) + edge_cases, LABELLED_SCHEMA), steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = byte_gru.Network(
        *(weights.astype(float) for weights in byte_gru.init_network(3, 4, rng))
    )
    windows, classes = byte_gru.to_windows([b"abcab" * 14, "é".encode(), b"ca"])

    def compute_loss():
        target_probs = byte_gru.byte_probabilities(network, windows)[
            :, classes, np.arange(len(windows))
        ]
        return -np.log(target_probs[target_probs > 0]).mean()

    for weights, gradient in zip(
        network, byte_gru.compute_gradients(network, windows, classes), strict=True
    ):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )
        weights += delta


def test_byte_predictions_use_bidirectional_context():
    network = byte_gru.init_network(2, 8, np.random.default_rng(0))
    middle_byte_probs = byte_gru.byte_probabilities(
        network, byte_gru.to_windows([b"axa", b"bxa", b"axb"])[0]
    )[1, 0]
    assert len(set(middle_byte_probs)) == 3


def test_classifies_unseen_documents(spark, model):
    _, texts, languages = zip(*generate_corpus(90, first_seed=1000), strict=True)
    assert model.languages == ["ab", "cd", "ef"]
    assert [language for language, _ in predict_languages(spark, texts, model)] == list(
        languages
    )


def test_scores_long_text_without_truncation(spark, model):
    mixed_text = generate_text(100_000, 0, SYLLABLES["ab"]) + generate_text(
        300_000, 0, SYLLABLES["cd"]
    )
    [(language, score)] = predict_languages(spark, [mixed_text], model)
    assert language == "cd" and score == pytest.approx(0.75, abs=0.05)


def test_non_alphabetic_texts_are_undetermined(spark, model):
    *non_alphabetic, (language, score) = predict_languages(
        spark, [None, "", " 12 ½ 😀 !", "語"], model
    )
    assert (
        non_alphabetic == [("und", 0.0)] * 3
        and language in model.languages
        and 0 < score <= 1
    )


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = table(
        spark,
        [(seed, f"ka {seed}", "common") for seed in range(3000)] + [(-1, "žu", "rare")],
        LABELLED_SCHEMA,
    )
    model_a, model_b = (
        fit_language_model(docs.repartition(n), sample_documents=20, steps=2)
        for n in (1, 5)
    )
    assert model_a.languages == ["common", "rare"]
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_filter_preserves_schema_and_matching_rows(spark, model):
    rows = [
        *generate_corpus(6, first_seed=600),
        *generate_corpus(1, first_seed=600),
        (7, None, "ab"),
        (None, "1 2 3", None),
    ]
    docs = table(spark, rows, LABELLED_SCHEMA)
    result = filter_by_language(docs, model)
    assert result.dtypes == docs.dtypes and sorted(
        collect_row_counts(result, "doc_id", "text", "lang").elements()
    ) == sorted(rows[:7])
    assert collect_row_counts(
        filter_by_language(docs, model, wanted=["ef"]), "lang"
    ) == {("ef",): 2}
    assert filter_by_language(table(spark, [], LABELLED_SCHEMA), model).collect() == []


def test_score_threshold_applies_only_to_long_texts(spark, model):
    network = model.network
    uniform_model = model._replace(
        network=network._replace(output=0 * network.output, bias=0 * network.bias)
    )
    docs = table(spark, [(1, "kato"), (2, "kato " * 20), (3, "1 2 3")])
    assert collect_row_counts(filter_by_language(docs, uniform_model), "doc_id") == {
        (1,): 1
    }
    assert filter_by_language(docs, uniform_model, short_bytes=0).collect() == []
    assert filter_by_language(docs, uniform_model, wanted=["ef"]).collect() == []


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, ["words"], model) == [("und", 0.0)]
    assert collect_row_counts(
        filter_by_language(table(spark, [(1, "words"), (2, None)]), model), "doc_id"
    ) == {(1,): 1}


def test_classifies_held_out_documents(spark, medium):
    result = queries.document_languages(spark, medium).join(
        spark.read.parquet(f"{medium}/documents.parquet"), "doc_id"
    )
    rows = result.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
