import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pactmill.llm import queries
from pactmill.llm.bpe import Vocabulary, decode_documents
from pactmill.sources.schemas import SchemaMismatch
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose, table, sort_rows

PARAMETRIZE_STAGES = pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {doc_id: prose(doc_id, 150) for doc_id in range(80)}
    junk_docs = {
        100 + n: prose(f"junk {n}", 80).upper().replace(" ", "!! ") for n in range(12)
    }
    question = prose("question", 30)
    injected_docs = {
        200: clean_docs[3],
        201: clean_docs[4].replace(". ", ".\n"),
        202: f"{prose('leak', 90)} {question}",
        # Fake password, for testing only.
        203: f"{prose('secret', 90)} password=hunter22",
    }
    texts = clean_docs | junk_docs | injected_docs
    corpus = pa.table({"doc_id": [*texts], "text": [*texts.values()]})
    pq.write_table(corpus, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    dirs = str(tmp_path), str(tmp_path / "outputs")
    decoded_df = decode_documents(corpus_pipeline.run(spark, *dirs), Vocabulary.load())
    expected = clean_docs | {203: f"{prose('secret', 90)} password=[REDACTED]"}
    assert {
        doc_id: content.decode() for doc_id, content in decoded_df.collect()
    } == expected
    assert dict(corpus_pipeline.fates(spark, *dirs).collect()) == {
        **dict.fromkeys(expected),
        **dict.fromkeys(junk_docs, "quality_classifier"),
        **dict.fromkeys([200, 201], "simhash_near_dedup"),
        202: "benchmark_decontamination",
    }


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    calls = []

    def stable_stage(spark, df, data_dir):
        calls.append("steady")
        return df

    def flaky_stage(spark, df, data_dir):
        calls.append("shaky")
        if calls.count("shaky") == 1:
            raise InterruptedError
        return df

    def write_input(table_name: str, *texts: str) -> None:
        arrow_table = pa.table({"doc_id": range(len(texts)), "text": texts})
        pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("steady", stable_stage), ("shaky", flaky_stage)]
    )
    dirs = str(tmp_path), str(tmp_path / "outputs")
    write_input("benchmark", "question")
    write_input("documents", "old")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, *dirs)
    assert sort_rows(corpus_pipeline.run(spark, *dirs)) == [(0, "old")]
    assert calls == ["steady", "shaky", "shaky"]

    write_input("documents", "old", "new")
    assert sort_rows(corpus_pipeline.run(spark, *dirs)) == [(0, "old"), (1, "new")]


@PARAMETRIZE_STAGES
@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd rows", "no rows"])
def test_stage_preserves_schema_and_adds_no_rows(spark, odd_corpus, name, rows):
    input_df = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, odd_corpus)
    result_ids = [row.doc_id for row in result_df.collect()]
    assert bool(rows) <= len(result_ids) <= len(rows) and set(result_ids) <= set(
        dict(rows)
    )
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == input_df.dtypes


def test_redaction_updates_n_chars_only_for_modified_texts(spark):
    # Fake token, for testing only.
    rows = [(1, "é token=abcdef", 14), (2, "clean", None), (3, None, 7)]
    df = table(spark, rows, "doc_id bigint, text string, n_chars bigint")
    result_df = corpus_pipeline.redact_secrets(spark, df, "").select(
        "doc_id", "text", "n_chars"
    )
    assert sort_rows(result_df) == [(1, "é token=[REDACTED]", 18), *rows[1:]]


def test_secret_scan_and_fingerprint_plans_have_no_python_udf_or_shuffle(
    spark, small_dir, capsys
):
    queries.secret_findings(spark, small_dir).explain()
    queries.document_fingerprints(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Exchange"))
    assert plans.count("ReadSchema: struct<doc_id:bigint,text:string>") == 2


def test_missing_text_column_raises_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "documents.parquet")
    with pytest.raises(SchemaMismatch, match="text"):
        corpus_pipeline.run(spark, str(tmp_path))


def test_readme_examples_run(spark, small_dir, capsys):
    readme = Path(queries.__file__).parents[1].joinpath("README.md").read_text("utf-8")
    for example in re.findall("```python\n(.*?)```", readme, re.DOTALL):
        exec(example, {"spark": spark, "data_dir": small_dir})
    assert capsys.readouterr().out.count("only showing top 3 rows") == 2
