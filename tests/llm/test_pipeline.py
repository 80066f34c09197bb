"""End-to-end tests for the corpus pipeline. The low-quality and toxic texts are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import create_documents_df, create_labels_df, prose
from touchline.session import materialize


def write_data_dir(spark, data_dir, document_rows, label_rows) -> str:
    create_documents_df(spark, document_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_labels_df(spark, label_rows, "quality", "toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def outputs(monkeypatch):
    """Capture each stage's output rows during the next pipeline run, keyed by stage name."""
    rows_by_stage = {}

    def wrap_stage(name, stage):
        def run_and_capture(*args):
            result_df = materialize(stage(*args))
            rows_by_stage[name] = result_df.collect()
            return result_df

        return name, run_and_capture

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return rows_by_stage


def test_each_stage_processes_previous_stage_output(spark, tmp_path, outputs):
    rng = random.Random(0)
    texts = {doc_id: prose(rng, 4) for doc_id in range(200)}
    low_quality_ids = set(range(0, 200, 5))
    toxic_ids = set(range(1, 200, 5))
    duplicate_ids = {200, 201}
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "## ") for doc_id in low_quality_ids
    }
    texts |= {doc_id: texts[doc_id].replace(" ", " idiot ", 3) for doc_id in toxic_ids}
    texts |= {200: texts[2], 201: f"{texts[3]} Kalo.", 202: None, 203: " "}
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    label_rows = [
        (doc_id, int(doc_id not in low_quality_ids), int(doc_id in toxic_ids))
        for doc_id in range(160)
    ]
    pieces_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, [*rows, rows[4]], label_rows)
    )

    def get_output_ids(stage):
        return sorted(row.doc_id for row in outputs[stage])

    assert get_output_ids("quality") == sorted([*set(range(202)) - low_quality_ids, 4])
    assert get_output_ids("toxicity") == sorted(
        [*set(range(202)) - low_quality_ids - toxic_ids, 4]
    )
    assert get_output_ids("near_duplicates") == sorted(
        set(range(202)) - low_quality_ids - toxic_ids - duplicate_ids
    )
    assert (
        set(outputs["mixing"])
        < set(outputs["near_duplicates"])
        < set(create_documents_df(spark, rows).collect())
    )
    word_counts = [
        sum(len(row.text.split()) for row in outputs["mixing"] if row.source == source)
        for source in ("a", "b", None)
    ]
    assert [count / sum(word_counts) for count in word_counts] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.01
    )
    assert sorted(
        piece.doc_id for piece in pieces_df.filter("start = 0").collect()
    ) == get_output_ids("mixing")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
