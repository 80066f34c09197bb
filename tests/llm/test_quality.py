import random

import pytest

from tests.compare import fetch_sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    prose,
)
from touchline.llm import queries
from touchline.llm.quality import fit_quality_model, score_quality


def junk(rng: random.Random, lines: int = 3) -> str:
    """Generate low-quality text by deliberately corrupting synthetic prose."""
    return prose(rng, lines).upper().replace(" ", "## ")


@pytest.fixture(scope="module")
def score(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng) if doc_id % 3 else f"{junk(rng)}\nKalo miren tusa vel.")
        for doc_id in range(150)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + [
        (150, 1),
        (999, 0),
        (None, 1),
        (1, None),
    ]
    model = fit_quality_model(
        create_documents_df(spark, [*rows, (150, None)]),
        create_labels_df(spark, label_rows, "quality"),
    )

    def score_texts(*texts):
        documents_df = create_documents_df(spark, [(None, text) for text in texts])
        scored_df = score_quality(documents_df, model, output="score")
        assert scored_df.columns == documents_df.columns
        return [row.score for row in scored_df.collect()]

    return score_texts


def test_document_score_is_length_weighted_mean_of_line_scores(score):
    rng = random.Random(1)
    text = f"{prose(rng, 4)}\n{junk(rng, 3)}\n{prose(rng, 3)}"
    (result,) = score(text)
    assert [round(line_score) for line_score in result.lines] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    lengths = [len(line.replace(" ", "")) for line in text.split("\n")]
    assert result.score == pytest.approx(
        sum(line_score * length for line_score, length in zip(result.lines, lengths))
        / sum(lengths)
    )


def test_ambiguous_line_score_depends_on_adjacent_lines(score):
    rng = random.Random(2)
    in_clean_text, in_corrupted_text = score(
        *(f"{generate(rng, 1)}\nKalo\n{generate(rng, 1)}" for generate in (prose, junk))
    )
    assert in_clean_text.lines[1] > in_corrupted_text.lines[1] + 0.3


def test_long_text_is_not_truncated_and_duplicates_score_equally(score):
    rng = random.Random(3)
    long_text = f"{prose(rng, 500)}\n{junk(rng, 2500)}"
    original, clean, duplicate = score(long_text, prose(rng), long_text)
    assert original == duplicate and len(original.lines) == 3000
    assert 0.05 < original.score < 0.2 and clean.score > 0.9


def test_blank_texts_score_zero(score):
    results = score(*EDGE_CASE_TEXTS)
    assert [result.score for result in results[:3]] == [0, 0, 0]
    assert all(0 <= result.score <= 1 for result in results)


def test_handles_empty_tables(spark, score):
    assert score() == []
    untrained_model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [], "quality")
    )
    assert score_quality(
        create_documents_df(spark, [(1, "Kalo.")]), untrained_model
    ).first().quality == (0.5, [0.5])


def test_held_out_recall_exceeds_threshold_per_class(spark, small_tables):
    true_labels = dict(
        fetch_sql_rows("SELECT doc_id, quality FROM labels", small_tables)
    )
    held_out_rows = (
        queries.document_quality(spark, small_tables).filter("held_out").collect()
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in held_out_rows
            if true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)
