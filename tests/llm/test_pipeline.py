"""Test that each pipeline stage processes the previous stage's output. The corpus is synthetic."""

import random

import pytest

import corpus_pipeline
from asknown.sources.files import ForeignFolderError, HadoopPath
from asknown.sources.tables import materialize
from tests.llm.corpora import make_documents, make_random_text


def _write_data_dir(spark, data_dir, rows):
    docs_df = make_documents(
        spark, rows, lang="xx", score="mine", removed="mine", n_words="mine"
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.sql("VALUES (1L, 0), (2L, NULL) AS labels(doc_id, toxic)").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        doc_id: make_random_text(rng, 2_000 if doc_id < 3 else 60)
        for doc_id in range(30)
    }
    passage = " ".join(clean_texts[0].split()[100:160])
    unique_text = make_random_text(rng, 80)
    rows = [
        *clean_texts.items(),
        (5, clean_texts[5]),
        (40, "you stupid idiot, you worthless scum"),
        (41, clean_texts[1]),
    ]
    rows += [
        (42, clean_texts[2] + " end"),
        (43, f"{unique_text} {passage} The end."),
        (44, passage),
        (45, None),
        (46, ""),
    ]
    data_dir = _write_data_dir(spark, tmp_path, rows)

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = sorted(doc_id for doc_id, _ in rows)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([40], [1, 5, 45], [42], [44])
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs_df.dtypes == source_df.dtypes
            and sorted(row.doc_id for row in docs_df.collect()) == remaining_ids
        )

    expected_texts = {**dict(rows), 43: f"{unique_text} The end."}
    assert {
        (row.doc_id, row.text, row.n_chars, row.removed) for row in docs_df.collect()
    } == {
        (doc_id, expected_texts[doc_id], len(expected_texts[doc_id]), "mine")
        for doc_id in remaining_ids
    }
    pieces = corpus_pipeline.run(spark, data_dir).where("start = 0").collect()
    assert sorted(piece.doc_id for piece in pieces) == remaining_ids


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = _write_data_dir(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")])
    work_dir = f"{tmp_path}/work"
    intermediate_dfs = []

    def drop_first_row(spark, docs_df, _):
        intermediate_dfs.append(materialize(docs_df.orderBy("doc_id").offset(1)))
        return intermediate_dfs[-1]

    def simulate_interruption(spark, docs_df, _):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", drop_first_row), ("two", simulate_interruption)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first_row), ("two", drop_first_row)]
    )
    for _ in range(2):
        assert [
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir, work_dir).collect()
        ] == [3]

    assert len(intermediate_dfs) == 2
    assert not any(
        HadoopPath(spark, df.inputFiles()[0]).exists() for df in intermediate_dfs
    )
    with pytest.raises(ForeignFolderError):
        corpus_pipeline.run(spark, f"{data_dir}/other", work_dir)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, _write_data_dir(spark, tmp_path, rows)
    ).count() == len(rows)
