"""End-to-end tests of the five-stage pipeline on a corpus with one injected case per stage."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from slipbook.sinks.tables import VersionedTable
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text

ITEM = generate_text(50, 25)
PASSAGE = generate_text(51, 60)
CLEAN_DOCS = [(100 + i, generate_text(100 + i, 150)) for i in range(30)]


def write_corpus(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark = spark.createDataFrame(
        [(1, ITEM), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_failure(
    spark, plain_ids, tmp_path, monkeypatch
):
    injected_rows = [
        # Synthetic, deliberately corrupted text.
        (
            200,
            " ".join(f"{word.upper()}###!!" for word in generate_text(52, 80).split()),
        ),
        (201, CLEAN_DOCS[0][1].replace(" ", "  ")),
        (202, f"{generate_text(53, 90)}:{PASSAGE}"),
        (203, f"{generate_text(54, 90)}?{PASSAGE}"),
        (204, f"{generate_text(55, 90)} {ITEM}"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, make_edge_case_rows() + CLEAN_DOCS + injected_rows
    )
    stages = corpus_pipeline.STAGES
    output_dir = tmp_path / "out"

    def fail(*_):
        raise RuntimeError("this stage must not run")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    completed_stages = [(name, fail) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    pieces = corpus_pipeline.run(spark, data_dir, str(output_dir))

    retained_edge_cases = [make_edge_case_rows()[i] for i in (4, 5, 7, 8, 12)]
    deduplicated_rows = [
        (202, f"{generate_text(53, 90)}:"),
        (203, f"{generate_text(54, 90)}?"),
    ]
    expected = retained_edge_cases + CLEAN_DOCS + deduplicated_rows
    stage_outputs = [
        VersionedTable(spark, f"{output_dir}/{name}").read() for name, _ in stages[:-1]
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_outputs)
    assert_same_rows(stage_outputs[-1].select("doc_id", "text").collect(), expected)

    tokens_by_doc = defaultdict(list)
    for piece in pieces.orderBy("piece").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(
        tokens_by_doc[doc_id] == plain_ids(text) + [0]
        for doc_id, text in expected
        if doc_id != 5
    )
    assert set(tokens_by_doc) == {doc_id for doc_id, _ in expected}


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
