"""Corpus pipeline tests. The low-quality and contaminated documents are synthetic."""

import pytest

import corpus_pipeline
from coursepulse.cli import discover_queries
from coursepulse.llm import queries
from coursepulse.llm.__main__ import main
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, generate_text, write_corpus

QUERIES = list(discover_queries([queries]).values())


def test_each_stage_removes_only_targeted_content(spark, tmp_path, monkeypatch):
    clean_docs = [
        document(
            n,
            generate_text(100 + n, 40 + 5 * n) + "\nabout us" * (n % 3 == 0),
            f"site{n % 13}",
        )
        for n in range(120)
    ]
    low_quality_docs = [
        document(200 + n, generate_text(n).replace(" ", "$$$ ")) for n in range(30)
    ]
    duplicate_docs = [
        document(300, clean_docs[1]["text"]),
        document(301, clean_docs[118]["text"] + " ka"),
    ]
    contaminated_doc = document(400, f"{generate_text(400)} {generate_text(999, 30)}")
    rows = [
        *clean_docs,
        *low_quality_docs,
        *duplicate_docs,
        contaminated_doc,
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [(n, 1) for n in range(100)]
    data_dir = write_corpus(
        tmp_path, rows, [(1, generate_text(999, 30)), (None, None)], labels
    )

    stage_inputs = []

    def capture_input(stage):
        def run(spark, docs, sf_dir):
            stage_inputs.append(docs.toArrow().to_pylist())
            return stage(spark, docs, sf_dir)

        return run

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, data_dir)

    ids = [{row["doc_id"] for row in docs} for docs in stage_inputs]
    assert ids[0] - ids[1] - {-4, -5} == {-1, -2, -3, *range(200, 230)}
    assert ids[1] == ids[2]
    assert [row["doc_id"] for row in stage_inputs[2] if "about us" in row["text"]] == [
        0
    ]
    assert (
        ids[2] - ids[3] == {300, 301}
        and len(stage_inputs[2]) - len(stage_inputs[3]) == 3
    )
    assert ids[3] - ids[4] == {400}
    for row in stage_inputs[4]:
        assert row == document(row["doc_id"], row["text"], row["source"], row["lang"])
    packed_doc_ids = [
        doc_id
        for (doc_id,) in collect_rows(packed_df.filter("piece = 0").select("doc_id"))
    ]
    assert set(packed_doc_ids) == ids[4] and len(packed_doc_ids) == len(stage_inputs[4])


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda func: func.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [document(1, "MIT License")])
    output_dir = str(tmp_path / "out")
    main(["scan_licenses", data_dir, output_dir])
    assert collect_rows(spark.read.parquet(output_dir).select("doc_id", "labels")) == [
        (1, "mit")
    ]
