"""Tests for language identification on unseen text. The small corpora use synthetic languages."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import language_id, queries
from tapehouse.llm.arrays import RaggedArray
from tapehouse.llm.inputs import read_table
from tapehouse.llm.language_id import Model, TrainingConfig
from tapehouse.llm.words import ALPHANUMERIC, split_words
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, collect_tuples

FAST_TRAINING = TrainingConfig(max_passages=900, steps=6000)
SHARED_SYLLABLES = "ta na ri so me lu".split()
SYLLABLES = {
    "aa": [*SHARED_SYLLABLES, "kö", "vi"],
    "bb": [*SHARED_SYLLABLES, "que", "vi"],
    "cc": "жа ло ми ну ре сто".split(),
}


def random_text_in_language(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(frame(spark, "lang STRING, text STRING", rows))


def corpus():
    rng = random.Random(1)
    return [
        (lang, random_text_in_language(rng, lang, 70))
        for lang in ["aa"] * 600 + ["bb"] * 120 + ["cc"] * 40
    ]


def predict_languages(spark, model, texts):
    predictions = language_id.identify_languages(
        documents(spark, list(enumerate(texts))), model
    )
    return [row[1:] for row in sorted(collect_tuples(predictions))]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(
        make_labelled_df(
            spark, [*corpus(), (None, "ta na"), ("dd", "123"), ("ee", None)]
        ),
        FAST_TRAINING,
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    labels = list(SYLLABLES) * 60
    predictions = predict_languages(
        spark,
        model,
        [random_text_in_language(rng, lang, 60).upper() for lang in labels],
    )
    assert (
        model.languages == tuple(SYLLABLES)
        and [lang for lang, *_ in predictions] == labels
    )
    assert np.mean([accepted for *_, accepted in predictions]) > 0.97


def test_short_text_scores_are_calibrated_and_low_confidence_is_rejected(spark, model):
    rng = random.Random(3)
    labels = list(SYLLABLES) * 700
    predictions = predict_languages(
        spark,
        model,
        [
            random_text_in_language(rng, lang, rng.choice([1, 2, 4, 8, 16, 32]))
            for lang in labels
        ],
    )
    langs, scores, accepted = map(np.array, zip(*predictions))
    is_correct = langs == labels
    assert abs(scores.mean() - is_correct.mean()) < 0.03
    assert (
        accepted.mean() > 0.6
        and is_correct[accepted].mean()
        > 1 - 2 * FAST_TRAINING.max_error
        > is_correct.mean()
    )


def test_rejects_unknown_script(spark, model):
    [(lang, score, accepted)] = predict_languages(
        spark, model, ["αυτό το κείμενο είναι γραμμένο στα ελληνικά " * 5]
    )
    assert lang in SYLLABLES and score < 0.5 and not accepted


def test_rejects_unknown_language_in_known_script_despite_high_softmax_score(
    spark, model
):
    rng = random.Random(5)
    related_syllables = "que ta bro zin dul fep".split()
    texts = [
        " ".join(
            "".join(rng.choices(related_syllables, k=rng.randint(1, 3)))
            for _ in range(80)
        )
        for _ in range(40)
    ]
    _, scores, accepted = map(np.array, zip(*predict_languages(spark, model, texts)))
    assert np.mean(scores >= model.threshold) > 0.5 and not accepted.any()


def test_batched_profile_totals_match_per_text_totals(model):
    rng = random.Random(6)
    texts = [
        "",
        *(
            random_text_in_language(rng, lang, rng.randrange(1, 9))
            for lang in list(SYLLABLES) * 5
        ),
        "1 2",
    ]
    languages = np.array([0, *(rng.randrange(2) for _ in texts[2:]), 2])

    def compute_totals(batch_texts, batch_languages):
        words = split_words(RaggedArray.of_binary(pa.array(batch_texts)), ALPHANUMERIC)
        return list(
            model.profiles.totals(
                RaggedArray.of_binary(words.distinct), words.ids, batch_languages
            )
        )

    assert compute_totals(texts, languages) == [
        compute_totals([text], languages[[i]])[0] for i, text in enumerate(texts)
    ]


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    assert (
        predict_languages(
            spark,
            model,
            [
                f"{random_text_in_language(rng, 'aa', 20_000)} {random_text_in_language(rng, 'cc', 300_000)}"
            ],
        )[0][0]
        == "cc"
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    rows = make_edge_case_rows()
    predictions = language_id.identify_languages(documents(spark, rows), model)
    expected = [
        (doc_id, *[not any(map(str.isalpha, text or ""))] * 2, True)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        predictions.selectExpr(
            "doc_id", "lang_pred = 'und'", "score = 0", "score BETWEEN 0 AND 1"
        ),
        expected,
    )
    assert language_id.identify_languages(documents(spark, []), model).collect() == []


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained = language_id.train(
        make_labelled_df(spark, corpus()[::-1] + corpus()[:1] * 500).repartition(5),
        FAST_TRAINING,
    )
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.threshold == model.threshold
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = ["tavi", "köri soque", "жало", "quebro zinque dulque " * 30]
    assert predict_languages(
        spark, Model.load(spark, str(tmp_path / "model")), texts
    ) == predict_languages(spark, model, texts)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0, False)), ([("aa", "ta")], ("aa", 1, True))]
)
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    assert predict_languages(
        spark, language_id.train(make_labelled_df(spark, rows), FAST_TRAINING), ["tana"]
    ) == [expected]


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(stored(data_dir, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in held_out if row.accepted]
        )
        > 0.98
    )


def test_rejects_sample_corpus_language_excluded_from_training(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    [(excluded_lang,)] = collect_tuples(docs.selectExpr("max(lang)"))
    model = language_id.train(
        docs.filter(f"doc_id % 2 = 0 AND lang != '{excluded_lang}'"),
        TrainingConfig(steps=6000),
    )
    predictions = language_id.identify_languages(
        docs.filter("doc_id % 2 = 1"), model
    ).join(docs, "doc_id")
    acceptance_rates = dict(
        collect_tuples(
            predictions.selectExpr(f"lang = '{excluded_lang}' AS new", "int(accepted)")
            .groupBy("new")
            .avg()
        )
    )
    assert acceptance_rates[True] < 0.03 and acceptance_rates[False] > 0.93
