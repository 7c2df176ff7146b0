from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adrank.llm.corpus import tokenizer_file
from adrank.session import materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    dicts,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark):
    # The email address is synthetic.
    rows = [
        (20, generate_text(1) + " more"),
        (21, generate_text(21) + " jo@example.org"),
        (22, "spam " * 99),
    ]
    docs = with_conflicting_columns(documents(spark, edge_case_rows() + rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    *outputs, packed = map(dicts, results)
    for result, output in zip(results, outputs):
        assert result.dtypes == docs.dtypes
        assert_extra_columns_preserved(result, output)

    filtered, deduped, redacted, mixed = (
        Counter(row["doc_id"] for row in output) for output in outputs
    )
    assert filtered == Counter([1, 2, 6, 8, 8, None, -11, 20, 21])
    assert deduped == redacted == Counter([1, 6, 8, None, -11, 21])
    assert generate_text(21) + " [EMAIL]" in [row["text"] for row in outputs[2]]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[2])
    assert set(mixed) <= set(deduped) and max(mixed.values()) == 2

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter(
        i for row in outputs[3] for i in [*tokenizer.encode(row["text"]).ids, 1]
    )
    assert (
        Counter(i for row in packed for i in np.frombuffer(row["ids"], "<u4"))
        == expected
    )


def test_all_stages_handle_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    documents(spark, edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    calls = []

    def fail_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        return corpus_pipeline.filter_by_quality(*args)

    stages = [(name, fail_on_second_call) for name in ("first", "second")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count() == 7
    assert len(calls) == 3


def test_checkpoint_is_reused_only_if_input_is_unchanged(spark, tmp_path, monkeypatch):
    calls = []
    corpus_dir = str(tmp_path / "corpus")
    output_dir = tmp_path / "stages"

    def make_stage(name):
        return name, lambda spark, docs, sf_dir: calls.append(name) or docs

    def write_corpus(text):
        df = spark.range(1).selectExpr("id AS doc_id", f"'{text}' AS text")
        df.write.mode("overwrite").parquet(f"{corpus_dir}/documents.parquet")

    def run_pipeline():
        calls.clear()
        return (
            corpus_pipeline.run(spark, corpus_dir, str(output_dir)).first()["text"],
            calls,
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    write_corpus("old")
    assert run_pipeline() == ("old", ["first", "second"])
    assert run_pipeline() == ("old", [])
    (output_dir / "first" / "_made_from").write_text("")
    assert run_pipeline() == ("old", ["first", "second"])
    write_corpus("new")
    assert run_pipeline() == ("new", ["first", "second"])
