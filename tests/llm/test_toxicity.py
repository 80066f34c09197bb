"""Tests for the toxicity classifier. The abusive texts are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.compare import fetch_sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    prose,
)
from touchline.llm import queries, toxicity
from touchline.llm.toxicity import fit_toxicity_model, score_toxicity


@pytest.fixture(scope="module")
def training_tables(spark):
    rng = random.Random(0)
    suffixes = ["idiot moron", "zorgul zorgulo", "zorgulen zorgul", *[""] * 5]
    rows = [(doc_id, f"{prose(rng)} {suffixes[doc_id % 8]}") for doc_id in range(240)]
    label_rows = [
        (n, None if n % 7 == 0 else int(n % 8 in (1, 2)), int(n % 8 < 3))
        for n in range(240)
    ]
    label_rows += [(240, 0, 0), (999, 1, 1), (None, 1, 1), (5, 1, None)]
    return create_documents_df(spark, [*rows, (240, None)]), create_labels_df(
        spark, label_rows, "slur", "toxic"
    )


@pytest.fixture(scope="module")
def model(training_tables):
    return fit_toxicity_model(*training_tables, ["slur", "toxic"])


@pytest.fixture(scope="module")
def score(spark, model):
    def score_texts(*texts):
        documents_df = create_documents_df(spark, [(None, text) for text in texts])
        scored_df = score_toxicity(documents_df, model, output="score")
        assert scored_df.columns == documents_df.columns
        return [row.score for row in scored_df.collect()]

    return score_texts


def test_distinguishes_categories_including_unseen_word_forms(score):
    clean_text = prose(random.Random(1))
    results = score(
        clean_text, f"{clean_text} IDIOT, moron!", f"{clean_text} zorgulish zorgulesque"
    )
    flagged = [
        {category for category, prob in result.asDict().items() if prob >= 0.5}
        for result in results
    ]
    assert flagged == [set(), {"insult", "toxic"}, {"slur", "toxic"}]


def test_final_classifier_uses_earlier_category_predictions(model):
    assert list(model.links) == ["insult", "contempt", "threat", "slur", "toxic"]
    insult_weight, contempt_weight, _, slur_weight = model.links[
        "toxic"
    ].earlier_weights
    assert insult_weight > 0.5 and slur_weight > 0.5 and contempt_weight == 0


def test_classifier_chain_trains_on_out_of_fold_probabilities(training_tables):
    fit_calls = []

    def fit_and_record(bags, upstream_probs, is_positive, train_mask):
        classifier = toxicity._fit_category_classifier(
            bags, upstream_probs, is_positive, train_mask, penalty=0.1, tolerance=1e-3
        )
        fit_calls.append(
            (
                upstream_probs,
                train_mask,
                classifier.predict(bags.features, upstream_probs),
            )
        )
        return classifier

    documents_df, labels_df = training_tables
    examples = (
        documents_df.join(labels_df, "doc_id")
        .select("text", "toxic")
        .dropna()
        .toArrow()
    )
    toxicity._fit_classifier_chain(
        ["toxic"],
        {"insult": ["idiot"]},
        3,
        fit_and_record,
        examples["text"].combine_chunks(),
        examples,
    )
    _, *fold_calls, (final_inputs, _, _) = fit_calls
    assert (sum(~train_mask for _, train_mask, _ in fold_calls) == 1).all()
    assert all(
        (final_inputs[~train_mask, 0] == predicted[~train_mask]).all()
        for _, train_mask, predicted in fold_calls
    )


def test_near_duplicate_toxic_examples_do_not_bias_benign_terms(spark, training_tables):
    clean_text = prose(random.Random(3), 6)
    near_duplicates = [
        (doc_id, f"{clean_text} idiot moron {doc_id}") for doc_id in range(1000, 1120)
    ]
    documents_df, labels_df = training_tables

    def fit_with_toxic_rows(rows):
        extra_labels_df = create_labels_df(
            spark, [(doc_id, 0, 1) for doc_id, _ in rows], "slur", "toxic"
        )
        return fit_toxicity_model(
            documents_df.union(create_documents_df(spark, rows)),
            labels_df.union(extra_labels_df),
            ["slur", "toxic"],
        )

    model = fit_with_toxic_rows(near_duplicates)
    texts = [
        clean_text,
        near_duplicates[0][1],
        f"{prose(random.Random(4))} zorgul zorgulo",
    ]
    scored_rows = (
        score_toxicity(create_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxicity.toxic >= 0.5 for row in scored_rows] == [False, True, True]
    assert set(model.terms.to_pylist()) == set(
        fit_with_toxic_rows(near_duplicates[:1]).terms.to_pylist()
    )


def test_near_duplicate_is_new_example_only_if_labels_differ():
    text = prose(random.Random(5), 6)
    other_text = prose(random.Random(6), 6)
    texts = pa.array([text, text, f"{text} again", f"{text} idiot", other_text, ""])
    is_new = toxicity._is_new_example(texts, pa.table({"toxic": [0, 0, 0, 1, 0, 0]}))
    assert is_new.tolist() == [True, False, False, True, True, True]


def test_long_text_is_not_truncated_and_duplicates_score_equally(score):
    clean_text = prose(random.Random(2), 1000)
    original, clean, duplicate = score(
        clean_text + " idiot moron" * 300, clean_text, clean_text + " idiot moron" * 300
    )
    assert original == duplicate and clean.toxic < 0.5 < original.toxic


def test_texts_without_words_are_not_toxic(score):
    results = score(*EDGE_CASE_TEXTS)
    assert all(set(result) == {0} for result in results[:3]) and all(
        result.toxic < 0.5 for result in results
    )


def test_handles_empty_tables(spark, score):
    assert score() == []
    untrained_model = fit_toxicity_model(
        create_documents_df(spark, []), create_labels_df(spark, [], "toxic")
    )
    assert set(
        score_toxicity(create_documents_df(spark, [(1, "idiot")]), untrained_model)
        .first()
        .toxicity
    ) == {0}


def test_held_out_recall_exceeds_threshold_per_class(spark, medium_tables):
    true_labels = dict(
        fetch_sql_rows("SELECT doc_id, toxic FROM labels", medium_tables)
    )
    held_out_rows = (
        queries.document_toxicity(spark, medium_tables).filter("held_out").collect()
    )
    for label, min_recall in [(0, 0.99), (1, 0.9)]:
        predictions = [
            row.toxic for row in held_out_rows if true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > min_recall * len(predictions)
