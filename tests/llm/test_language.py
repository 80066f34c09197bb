import random

import pytest

from tests.compare import fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_words
from touchline.llm import queries
from touchline.llm.language import fit_language_model, identify_languages

# Syllables for three synthetic languages. The first two share the word "da".
SYLLABLES = {"aa": "ka lo mi ren da", "bb": "schü tz ög ber da", "cc": "жа ло ми"}


def generate_text(language: str, num_words: int, seed: int) -> str:
    return " ".join(generate_words(random.Random(seed), num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (doc_id, generate_text(language, 80, doc_id), language)
        for doc_id, language in enumerate([*SYLLABLES] * 15)
    ]
    model = fit_language_model(
        create_documents_df(
            spark, [*rows, (90, None, "aa"), (91, "kalo", None), (92, "42", "dd")]
        )
    )

    def predict_languages(*texts):
        corpus = create_documents_df(spark, [(None, text, "cc") for text in texts])
        result = identify_languages(corpus, model, output="score")
        assert result.columns == corpus.columns
        return [row.score for row in result.collect()]

    return predict_languages


def test_detects_language_switch_at_correct_character_offset(identify):
    first = "Ögber SCHÜTZ tzschü da berög ögög, schüber"
    second = "kalo miren da renka"
    (prediction,) = identify(f"{first} — {second}!")
    assert prediction.spans == [
        (0, len(first), "bb"),
        (len(first) + 3, len(first) + 3 + len(second), "aa"),
    ]
    assert (prediction.lang, prediction.score) == (
        "bb",
        pytest.approx(7 / 11, abs=0.05),
    )


def test_long_text_is_not_truncated_and_duplicates_get_same_prediction(identify):
    long_text = f"{generate_text('aa', 8000, 1)} {generate_text('cc', 12_000, 2)}"
    first, short, second = identify(long_text, "kalo", long_text)
    assert first == second and (first.lang, short.lang) == ("cc", "aa")
    assert first.score == pytest.approx(0.6, abs=0.01)


def test_only_texts_without_letters_are_undetermined(identify):
    *no_letters, one_long_word, unknown_script = identify(*EDGE_CASE_TEXTS, "端末")
    assert no_letters == [("und", 0.0, [])] * 5
    assert {one_long_word.lang, unknown_script.lang} <= set(SYLLABLES)


def test_handles_empty_input_and_empty_training_set(spark, identify):
    assert identify() == []
    untrained_model = fit_language_model(create_documents_df(spark, []))
    assert identify_languages(
        create_documents_df(spark, [(1, "kalo")]), untrained_model
    ).first().language == ("und", 0.0, [])


def test_predicts_language_of_held_out_documents(spark, small_tables):
    labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", small_tables))
    result = queries.document_languages(spark, small_tables).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert (
        len(result) == len(labels)
        and len(is_correct) > 200
        and sum(is_correct) > 0.98 * len(is_correct)
    )
    assert all(0 <= row.score <= 1 for row in result)
