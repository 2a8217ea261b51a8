"""End-to-end pipeline tests on the sample corpus with injected synthetic documents."""

import pytest

import corpus_pipeline
from cashweir.llm.queries import read_corpus_table
from cashweir.sources.scratch import materialize
from tests.llm.texts import EDGE_CASE_ROWS

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage(spark, sample_bank, library_tokenizer, tmp_path):
    docs_df, benchmark_df = (
        read_corpus_table(spark, sample_bank, name)
        for name in ("documents", "benchmark")
    )
    words = [
        word
        for row in docs_df.where("lang = 'en'").orderBy("doc_id").head(20)
        for word in row.text.split()
        if word.isalpha()
    ]
    base_texts = [" ".join(words[start::7][:200]) for start in range(3)]
    injected_docs = {
        -1: base_texts[0],
        -2: base_texts[0] + " and more",
        -3: f"{base_texts[1]} {benchmark_df.first().text}",
        -4: f"{base_texts[2]} jane [at] example [dot] com",
        -5: "12345 *** 67890",
    }
    rows = [
        (doc_id, text, None, "test", len(text))
        for doc_id, text in injected_docs.items()
    ]
    docs_df.union(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        row.doc_id: library_tokenizer.decode(row.token_ids)
        for row in result
        if row.doc_id < 0
    } == {
        -2: injected_docs[-2],
        -4: f"{base_texts[2]} [EMAIL]",
    }
    assert all(row.lossless for row in result)
    assert len(result) > 0.75 * docs_df.count()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_bank, table, rows):
    docs_df = table(
        [(doc_id, text, "en" if doc_id else None, None, None) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    input_rows = docs_df.collect()
    for _, stage in filter_stages:
        result_df = materialize(stage(spark, docs_df, sample_bank))
        assert result_df.dtypes == docs_df.dtypes
        assert all(row in input_rows for row in result_df.collect())
    assert [row.lossless for row in encode(spark, docs_df, sample_bank).collect()] == [
        True
    ] * len(rows)
