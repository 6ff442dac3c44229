import random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, documents, create_df
from tonegauge.llm.language_id import (
    identify_language,
    load_language_model,
    save_language_model,
    train_language_model,
)
from tonegauge.llm.subword_model import TrainingConfig, fit_subword_model

# Synthetic test languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ka ti mo ru le sa",
    "bb": "ka ti mo ru le ze",
    "cc": "ол ми за ту",
    "dd": "日 本 語 文",
}
TRAINING_CONFIG = TrainingConfig(max_rows=400, n_steps=3000, target_precision=0.98)
COLUMNS = "doc_id long, text string, lang string"


def generate_language_text(language, n_words, seed):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def language_model(spark):
    doc_counts = dict.fromkeys(SYLLABLES, 80) | {"aa": 2000}
    rows = [
        (i, generate_language_text(language, 60, i), language)
        for language, n in doc_counts.items()
        for i in range(n)
    ]
    rows += [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None)]
    rows += [(3, generate_language_text("bb", 60, "copied"), "bb")] * 500
    return train_language_model(
        create_df(spark, rows, COLUMNS), training=TRAINING_CONFIG
    )


def test_reloaded_model_classifies_unseen_texts(spark, language_model, tmp_path):
    save_language_model(spark, language_model, str(tmp_path / "model.npz"))
    loaded = load_language_model(spark, str(tmp_path / "model.npz"))
    languages = list(SYLLABLES) * 50
    texts = [
        generate_language_text(language, 40, -1 - i).upper()
        for i, language in enumerate(languages)
    ]
    assert (loaded.labels, loaded.min_score) == (
        tuple(SYLLABLES),
        language_model.min_score,
    )
    assert (
        collect_by_id(identify_language(documents(spark, texts), loaded), "lang_pred")
        == languages
    )


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(
    spark, language_model
):
    languages = ["aa", "bb"] * 1000
    texts = [
        generate_language_text(language, 2 + i // 2 % 3, -1 - i)
        for i, language in enumerate(languages)
    ]
    rows = collect_by_id(
        identify_language(documents(spark, texts), language_model),
        "lang_pred",
        "score",
        "rejected",
    )
    predicted, scores, rejected = map(np.array, zip(*rows))
    correct = predicted == languages
    assert correct.mean() < 0.9 and scores.mean() == pytest.approx(
        correct.mean(), abs=0.05
    )
    assert (
        0.05 < rejected.mean() < 0.7
        and correct[~rejected].mean() > correct[rejected].mean() + 0.2
    )


def test_texts_without_letters_are_undetermined(spark, language_model):
    result = identify_language(
        documents(spark, [None, "", " 12 😀 ²", "́", "ǅ"]), language_model
    )
    *no_letter_rows, unseen_letter_row = collect_by_id(
        result, "lang_pred", "score", "rejected"
    )
    assert no_letter_rows == [("und", 0.0, True)] * 4
    assert unseen_letter_row[0] in SYLLABLES and unseen_letter_row[2]


def test_long_text_is_scored_in_full_and_independently_of_batch(language_model):
    texts = [
        generate_language_text("cc", 9, 0),
        f"{generate_language_text('cc', 30_000, 1)} {generate_language_text('aa', 90_000, 2)}",
        "",
        generate_language_text("dd", 5, 3),
    ]
    logits, counts = language_model.logits(texts)
    unbatched = [language_model.logits([text]) for text in texts]
    assert language_model.labels[logits[1].argmax()] == "aa"
    assert counts.tolist() == [n[0] for _, n in unbatched]
    assert logits == pytest.approx(
        np.concatenate([text_logits for text_logits, _ in unbatched]), abs=1e-3
    )


def test_supports_more_languages_than_dimensions():
    labels = list(SYLLABLES) * 20
    texts = [
        generate_language_text(language, 60, i) for i, language in enumerate(labels)
    ]
    model = fit_subword_model(texts, labels, TrainingConfig(dimensions=3, n_steps=3000))
    logits, _ = model.logits(
        [generate_language_text(language, 80, "new") for language in SYLLABLES]
    )
    assert logits.argmax(axis=1).tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "a", "only")], "only")]
)
def test_trains_on_empty_or_single_row_input(spark, rows, expected):
    model = train_language_model(
        create_df(spark, rows, COLUMNS), training=TrainingConfig(n_steps=10)
    )
    assert collect_by_id(
        identify_language(documents(spark, ["text"]), model), "lang_pred"
    ) == [expected]
