"""Tests for PDF text extraction. All PDFs, including the corrupt ones, are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pactmill.queries.documents import pdf_page_text, pdf_reading_order
from pactmill.settings import PDF_STREAM_BYTES
from pactmill.sources import tables
from pactmill.sources.pdf import TextRun, read_pages
from tests.support.compare import collect_sorted_rows
from tests.support.pdfs import make_lines_stream, make_pdf, make_positioned_stream
from tests.support.tables import read_rows, write_table

WIN_ANSI = bytes(range(256)).decode("cp1252", "ignore")
SCANNED_PAGE_STREAM = b"q 612 0 0 792 0 0 cm /Im1 Do Q"


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(WIN_ANSI, max_size=20), max_size=4), max_size=4),
    st.booleans(),
)
def test_page_text_round_trips(pages, compress):
    content = make_pdf([make_lines_stream(lines) for lines in pages], compress)
    assert read_pages(content) == ["\n".join(lines) for lines in pages]


@pytest.mark.parametrize(
    "shown, text",
    [
        (rb"(a (b (c)) \) \\) Tj", "a (b (c)) ) \\"),
        (rb"(\t\n\q\53\0533) Tj", "\t\nq++3"),
        (b"(one\\\nline) Tj (two\r\nlines) '", "oneline\ntwo\nlines"),
        (b'[(ker) -20 (ned)] TJ 1 2 (next) "', "kerned\nnext"),
        (b"% (comment) Tj\n(50% endstream endobj) Tj", "50% endstream endobj"),
        (b"/Span << /Alt (hidden) >> BDC (shown) Tj EMC", "shown"),
        (b"BI /W 1 /H 1 ID ((( EI (after) Tj", "after"),
        (b"( padded ) Tj () Tj", " padded \n"),
    ],
)
def test_string_syntax(shown, text):
    assert read_pages(make_pdf([b"BT " + shown + b" ET"])) == [text]


@pytest.mark.parametrize(
    "content",
    [
        make_pdf([b""], trailer=b"/Encrypt 9 0 R"),
        make_pdf([b""])[:-20],
        make_pdf([b""]).replace(b"/Kids[4 0 R]", b"/Kids[2 0 R]"),
        make_pdf([b""]).replace(b"4 0 obj", b"9 0 obj"),
        make_pdf([b""], compress=True).replace(b"/FlateDecode", b"/OtherDecode"),
        make_pdf([b"BT (open Tj ET"]),
        make_pdf([b"BT <0041> Tj ET"]),
    ],
)
def test_rejects_malformed_or_unsupported_pdfs(content):
    with pytest.raises(ValueError):
        read_pages(content)


def test_rejects_stream_exceeding_decompression_limit(monkeypatch):
    reduced_limit = PDF_STREAM_BYTES._replace(default=1_000)
    monkeypatch.setattr("pactmill.sources.pdf.PDF_STREAM_BYTES", reduced_limit)
    with pytest.raises(ValueError, match="inflates"):
        read_pages(make_pdf([b" " * 2_000], compress=True))


def test_undecodable_pdfs_are_quarantined(spark, odd_dir, warehouse):
    assert collect_sorted_rows(pdf_page_text(spark, odd_dir, warehouse.location)) == [
        ("2022/supply.txt", 1, "SUPPLY AGREEMENT\n1. Fees are due (net).", False),
        ("2022/supply.txt", 2, "", True),
    ]
    quarantined_df = warehouse.read(
        tables.get_quarantine_table(tables.PDF_PAGES)
    ).where("reason != ''")
    paths = [path for (path,) in collect_sorted_rows(quarantined_df, "path")]
    assert paths == ["2022/cut.pdf", "2022/hollow.pdf", "2022/padded.pdf"]


def test_complete_pdfs_yield_declared_page_count(spark, data_dir):
    expected_counts = {
        row["path"]: int(re.search(rb"/Count (\d+)", row["content"])[1])
        for row in read_rows(data_dir, "contract_files")
        if row["content"].startswith(b"%PDF-") and b"%%EOF" in row["content"][-1024:]
    }
    assert (
        dict(
            collect_sorted_rows(pdf_page_text(spark, data_dir).groupBy("path").count())
        )
        == expected_counts
    )


def test_decompression_limit_is_configurable(spark, tmp_path, warehouse):
    content = make_pdf([make_lines_stream(["x" * 2_000])], compress=True)
    write_table(tmp_path, "contract_files", [{"path": "a.pdf", "content": content}])
    spark.conf.set(PDF_STREAM_BYTES.key, 1_000)
    try:
        assert pdf_page_text(spark, str(tmp_path), warehouse.location).isEmpty()
    finally:
        spark.conf.unset(PDF_STREAM_BYTES.key)
    quarantined_df = warehouse.read(tables.get_quarantine_table(tables.PDF_PAGES))
    assert PDF_STREAM_BYTES.key in quarantined_df.first().reason
    assert pdf_page_text(spark, str(tmp_path)).count() == 1


def test_plain_pages_are_already_in_reading_order(spark, data_dir):
    ordered_df = pdf_reading_order(spark, data_dir)
    ordered_df = ordered_df.selectExpr(
        "path", "page_id", "page_text", "source = 'needs_ocr' AS scan"
    )
    assert collect_sorted_rows(ordered_df) == collect_sorted_rows(
        pdf_page_text(spark, data_dir)
    )


def test_orders_multi_column_text_and_runs_ocr_on_scans(spark, tmp_path):
    unordered_runs = [
        (320, 688, "right two"),
        (40, 50, "footer"),
        (65, 701, "one"),
        (40, 688, "left two"),
        (320, 700, "right one"),
        (40, 700, "left"),
        (40, 760, "A TITLE " + "=" * 90),
    ]
    content = make_pdf(
        [
            make_positioned_stream(unordered_runs),
            SCANNED_PAGE_STREAM,
            SCANNED_PAGE_STREAM,
        ]
    )
    write_table(tmp_path, "contract_files", [{"path": "a.pdf", "content": content}])

    def fake_ocr(pdf, page_id):
        if page_id == 3:
            raise RuntimeError("too faint")
        return [TextRun(0, 10, 10, "second"), TextRun(0, 22, 10, "first")]

    pages = pdf_reading_order(spark, str(tmp_path), recogniser=fake_ocr)
    column_text = "left one\nleft two\nright one\nright two"
    assert collect_sorted_rows(
        pages, "page_id", "source", "error", "line_count", "page_text"
    ) == [
        (1, "text_layer", None, 6, f"A TITLE {'=' * 90}\n{column_text}\nfooter"),
        (2, "ocr", None, 2, "first\nsecond"),
        (3, "ocr_failed", "too faint", 0, ""),
    ]
