"""Tests for the corpus pipeline stages. The toxic term and the credential are synthetic."""

import pytest

import corpus_pipeline
from budgetweave.llm.secret_scan import REDACTION
from budgetweave.sources.workspace import materialize
from tests.llm.corpora import make_edge_case_rows, make_documents_df, generate_text


@pytest.fixture
def folder(spark, tmp_path):
    def write_inputs(docs_df, labels):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_previous_stage_output(spark, folder):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000, 1300)]
    rows = [
        (n, generate_text(20, n) + " grobnik" * toxic) for n, toxic in labels
    ] + make_edge_case_rows()
    passage = generate_text(60, 50)
    original = generate_text(2000, 51)
    tracked_docs = {
        100: "you grobnik",
        101: original,
        102: f"{original} more",
        103: f"{generate_text(80, 52)}<{passage}>",
        104: f"Before ({passage}) after",
        105: "use password=9f3b07c1de52a84b6e today",
    }
    docs_df = make_documents_df(spark, [*rows, *tracked_docs.items()])
    sf_dir = folder(docs_df, labels)
    columns = docs_df.columns
    outputs = []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
        assert docs_df.columns == columns
        outputs.append(
            {
                row.doc_id: row.text
                for row in docs_df.collect()
                if row.doc_id in tracked_docs
            }
        )

    del tracked_docs[100]
    assert outputs[0] == tracked_docs
    del tracked_docs[102]
    assert outputs[1] == tracked_docs
    tracked_docs[104] = "Before () after"
    assert outputs[2] == tracked_docs
    tracked_docs[105] = f"use password={REDACTION} today"
    assert outputs[3] == tracked_docs
    assert pack(spark, docs_df, sf_dir).filter("start = 0").count() == docs_df.count()


def test_empty_input_returns_no_pieces(spark, folder):
    assert (
        corpus_pipeline.run(spark, folder(make_documents_df(spark, []), [])).collect()
        == []
    )
