"""Tests for document ingestion and extraction, using synthetic contracts and model responses."""

import json
import os

from pyspark import TaskContext

from pactmill.operators import extraction, model_extraction
from pactmill.operators.files import decode_files
from pactmill.plans.index import rebuild_index
from pactmill.queries import documents
from pactmill.session import small_files_session
from pactmill.sources import tables
from pactmill.sources.inputs import read_landing_folder, stream_landing_folder
from pactmill.sources.schemas import FIELDS
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.bronze import start_bronze_ingest
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.support.pdfs import make_lines_stream, make_pdf
from tests.support.tables import make_df, write_table


def make_text_documents(spark, text):
    return decode_files(
        make_df(spark, "contract_files", [{"path": "a", "content": text.encode()}])
    )


def test_triage_quarantines_files_except_text_and_complete_pdfs(
    spark, odd_dir, warehouse
):
    triaged_df = documents.file_triage(spark, odd_dir, warehouse.location)
    quarantined_df = warehouse.read(
        tables.get_quarantine_table(tables.FILE_FORMATS)
    ).where("reason != ''")
    invalid_df = triaged_df.where("format NOT IN ('text', 'pdf')")
    assert collect_sorted_rows(quarantined_df, "path", "format") == collect_sorted_rows(
        invalid_df, "path", "format"
    )
    assert quarantined_df.count() == 6


def test_custom_decoder_runs_once_per_file_and_failures_are_quarantined(
    spark, odd_dir, warehouse
):
    calls = spark.sparkContext.accumulator(0)

    def decode_latin1(content):
        calls.add(1)
        if not content.startswith(b"\xa7"):
            raise ValueError("not mine")
        return ["", content.decode("latin-1")]

    elements = documents.files_to_elements(
        spark, odd_dir, warehouse.location, decode_latin1
    )
    decoded_df = elements.where("path = '2021/latin1.txt'")
    assert collect_sorted_rows(decoded_df, "element_no", "page_id", "content_text") == [
        (0, 2, "§ Accord")
    ]
    quarantined_df = warehouse.read(tables.get_quarantine_table(tables.FILE_ELEMENTS))
    reasons = dict(collect_sorted_rows(quarantined_df, "path", "reason"))
    assert reasons["2022/supply.txt"] == "ValueError: not mine"
    assert "2021/latin1.txt" not in reasons
    assert calls.value == 4


def test_stored_file_elements_can_be_indexed(spark, odd_dir, warehouse):
    lines = documents.files_to_elements(spark, odd_dir, warehouse.location)
    chunks = rebuild_index(warehouse.read(tables.FILE_ELEMENTS), warehouse)
    valid_df = lines.where("confidence_score > 0.5")
    assert collect_sorted_rows(chunks, "path", "chunk_text") == collect_sorted_rows(
        valid_df, "path", "content_text"
    )


def test_split_elements_assigns_layout_labels(spark):
    text = "LEASE AGREEMENT\n1. Rent\n1.1 Rent is due.\nrent | May | $5\n- 1 -"
    elements = extraction.split_elements(make_text_documents(spark, text))
    labels = [
        label
        for _, label in collect_sorted_rows(elements, "element_no", "element_type")
    ]
    assert labels == ["title", "section_header", "text", "table", "page_footer"]


def test_insights_match_across_file_formats_and_encodings(spark, tmp_path, warehouse):
    pages = [
        ["LEASE AGREEMENT", "Made between Älder (A) and Birch (B)."],
        ["1. Rent is “due”."],
    ]
    text = "\f".join("\n".join(lines) for lines in pages)
    contents = {
        encoding: text.encode(encoding) for encoding in ("utf-8", "utf-16", "cp1252")
    }
    contents |= {
        "pdf": make_pdf([make_lines_stream(lines) for lines in pages]),
        "seal": b"\xff\x00\x01",
    }
    contents["damaged"] = text.encode() + b"\xff"
    files = [{"path": path, "content": content} for path, content in contents.items()]
    write_table(tmp_path, "contract_files", files)

    gold = collect_sorted_rows(
        documents.all_files_to_insights(spark, str(tmp_path), warehouse.location)
    )
    assert [row[0] for row in gold] == ["cp1252", "pdf", "utf-16", "utf-8"]
    (insights,) = {row[1:] for row in gold}
    assert insights[:5] == (None, "Älder", "Birch", "LEASE", 3)
    quarantined_df = warehouse.read(
        tables.get_quarantine_table(tables.ALL_UPLOADS.lines)
    )
    assert collect_sorted_rows(quarantined_df, "path", "reason") == [
        ("damaged", "ValueError: the text is UTF-8 with damaged bytes"),
        ("seal", "ValueError: the file is binary"),
    ]


def test_extraction_without_llm_falls_back_to_classifying_numbered_clauses(
    spark, data_dir
):
    extracted_df = documents.model_clause_extraction(spark, data_dir)
    clauses = documents.rejoin_wrapped_clauses(spark, data_dir)
    text_file_clauses = extracted_df.join(clauses, "path", "left_semi")
    assert_same_rows(text_file_clauses.select(*clauses.columns), clauses)
    fields = text_file_clauses.select("path", *FIELDS).distinct()
    assert_same_rows(fields, run_reference_sql("extract_contract_fields", data_dir))
    assert extracted_df.count() > clauses.count()
    assert extracted_df.where(
        "clause_type IS NULL OR confidence_score IS NULL"
    ).isEmpty()


def test_llm_calls_are_distributed_across_partitions(spark, small_dir):
    def model(prompt):
        prediction = {
            "first_line": 0,
            "clause_type": f"task {TaskContext.get().partitionId()}",
        }
        return json.dumps({"clauses": [prediction]})

    extracted_df = documents.model_clause_extraction(spark, small_dir, model=model)
    assert (
        extracted_df.select("clause_type").distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_invalid_llm_responses_do_not_alter_source_text(spark):
    def make_prediction(line, clause_type, confidence):
        return {
            "first_line": line,
            "clause_type": clause_type,
            "confidence": confidence,
        }

    responses = {
        "0": {
            "clauses": [
                make_prediction(1, "payment", 0.9),
                make_prediction(7, "stray", 1),
            ],
            "governing_law": " ",
        },
        "2": {
            "clauses": [
                make_prediction(3, "notices", 7),
                make_prediction(3, "notices", 7),
            ],
            "governing_law": "Vale",
        },
        "8": {"clauses": [], "governing_law": "Later"},
    }

    def model(prompt):
        first_line = prompt.splitlines()[-2].partition(":")[0]
        if first_line == "4":
            raise TimeoutError("no reply")
        return (
            f"```json\n{json.dumps(responses[first_line])}\n```"
            if first_line in responses
            else "Sorry {no}"
        )

    lines = extraction.body_lines(
        make_text_documents(spark, "a\nb\nc\nd\fe\nf\ng\nh\ni\nj")
    )
    parsed_df = model_extraction.parse_replies(
        model_extraction.run_model_on_excerpts(lines, model, 2, 2)
    )
    clauses = model_extraction.assemble_clauses(lines, parsed_df)
    assert collect_sorted_rows(
        clauses, "clause_text", "clause_type", "confidence_score", "governing_law"
    ) == [
        ("a", None, None, "Vale"),
        ("b c", "payment", 0.9, "Vale"),
        ("d", "notices", None, "Vale"),
        ("e f", None, None, "Vale"),
        ("g h i j", None, None, "Vale"),
    ]
    assert collect_sorted_rows(parsed_df.where("error IS NOT NULL"), "from_line") == [
        (4,),
        (6,),
    ]


def test_landing_files_are_ingested_exactly_once_regardless_of_mtime(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = str(tmp_path / "warehouse")
    written_files = {}

    def write_and_ingest(files, mtime):
        for name, content in files.items():
            path = landing_dir / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
            os.utime(path, (mtime, mtime))
            written_files[f"file:{path}"] = content
        session = small_files_session(spark)
        warehouse = Warehouse(session, target)
        stream = stream_landing_folder(session, str(landing_dir))
        start_bronze_ingest(stream, warehouse).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(tables.BRONZE_FILES), "path", "content"
        )

    first_run = write_and_ingest(
        {"2020/a/one.txt": b"one", "year=1/two #2.pdf": b"\xff"}, 1.7e9
    )
    assert first_run == sorted(written_files.items())
    assert write_and_ingest({"1999/x%20y.txt": b"one"}, 1e3) == sorted(
        written_files.items()
    )
    assert write_and_ingest({}, 0) == sorted(written_files.items())
    batch_df = read_landing_folder(spark, str(landing_dir))
    assert collect_sorted_rows(batch_df, "path", "content") == sorted(
        written_files.items()
    )
