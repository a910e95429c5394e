"""Edge-case rows for every input table.

All data is synthetic, including the companies, the logged questions and replies, and the
intentionally garbled text and corrupt files.
"""

from datetime import UTC, datetime, timedelta
from math import inf, nan

from pactmill.sources.schemas import FIELDS
from tests.support.pdfs import make_lines_stream, make_pdf

BASE_TIME = datetime(2024, 3, 1, 23, 59, tzinfo=UTC)

LEASE = (
    "\N{ZERO WIDTH NO-BREAK SPACE}Exhibit 1\r\n Lease  AGREEMENT \r\n\r\n"
    "Made BETWEEN Älder 𝔸 Inc (the\nLandlord) and Birch LLC (the Tenant).\n- 1 -\f\f"
    "1. Law\n1.1 It is governed by the\n- 3 -\flaws of North Vale; nothing else.\n"
    "12.5kg is no clause number\n#$%^&*\nab!?\n\x0b2. End\N{LINE SEPARATOR}\n\N{NO-BREAK SPACE}"
).encode()


def timestamp_at(offset_seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=offset_seconds)


def make_fields(*values: str | None) -> dict:
    return dict(zip(FIELDS, values))


def vector(*leading_values: float | None) -> list:
    return [*leading_values, *[0.0] * (64 - len(leading_values))]


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_hits(*hits: tuple) -> list[dict]:
    return _make_rows(
        "chunk_text document_name page_id element_type confidence_score distance", *hits
    )


def _make_choices(*contents: str | None) -> list[dict]:
    return [{"content": content, "finish_reason": "stop"} for content in contents]


_VALE_LEASE_FIELDS = make_fields("Vale", "Alder", "Birch", "Lease")
_PDF = make_pdf(
    [make_lines_stream(["SUPPLY AGREEMENT", "1. Fees are due (net)."]), b"q /Im1 Do Q"]
)

_FILES = _make_rows(
    "path modification_time content",
    ("2020/a/lease.txt", timestamp_at(5), LEASE),
    ("2020/b/lease.txt", timestamp_at(5), LEASE),
    ("2021/é #1%20.PDF", timestamp_at(-(10**8)), LEASE),
    ("2021/empty.txt", timestamp_at(0), b""),
    ("2021/also_empty.txt", timestamp_at(0), b""),
    ("2021/.blank", timestamp_at(0), b" \n\f\t"),
    ("2021/footer_only", timestamp_at(0), b"- 1 -"),
    ("2021/garbled", timestamp_at(0), b"#$%\n&*(a"),
    (
        "2021/late_title",
        timestamp_at(0),
        b"one\ntwo\nthree\nLate Agreement\ngoverned by the laws of .",
    ),
    ("2021/latin1.txt", timestamp_at(0), "§ Accord".encode("latin-1")),
    ("2021/surrogate.txt", timestamp_at(0), b"\xed\xa0\x80"),
    ("2022/supply.txt", timestamp_at(0), _PDF),
    ("2022/cut.pdf", timestamp_at(0), _PDF[:200]),
    ("2022/padded.pdf", timestamp_at(0), _PDF + b" " * 1024),
    ("2022/hollow.pdf", timestamp_at(0), b"%PDF-%%EOF"),
    ("folder/", timestamp_at(0), b"rent rent fees\nRENT fees rent\nno. 2\xc2\xb2 fees"),
)

_ELEMENTS = _make_rows(
    "element_id path page_id element_type content_text confidence_score extracted_fields "
    "extracted_at",
    (1, "2020/a/x.pdf", 1, "text", "low", 0.1, _VALE_LEASE_FIELDS, timestamp_at(0)),
    (
        2,
        "2020/nan/x.pdf",
        1,
        "text",
        "Notice of FEES",
        nan,
        _VALE_LEASE_FIELDS,
        timestamp_at(60),
    ),
    (
        3,
        "2020/a/x.pdf",
        3,
        "title",
        "LEASE",
        0.7,
        _VALE_LEASE_FIELDS,
        timestamp_at(59.999999),
    ),
    (
        4,
        "2020/a/x.pdf",
        3,
        "section_header",
        "1. Fees (c)",
        0.7,
        _VALE_LEASE_FIELDS,
        None,
    ),
    (
        5,
        "2020/a/x.pdf",
        6,
        "text",
        " Pay\t\tthe  FEES ",
        0.7,
        _VALE_LEASE_FIELDS,
        timestamp_at(-2 * 10**9),
    ),
    (
        6,
        "2020/a/x.pdf",
        9,
        "section_header",
        None,
        0.5,
        _VALE_LEASE_FIELDS,
        timestamp_at(0),
    ),
    (
        7,
        "2020/b/y.pdf",
        None,
        "text",
        "pay the fees",
        0.8,
        make_fields("b", "", None, " Lease"),
        timestamp_at(0),
    ),
    (
        7,
        "2020/b/y.pdf",
        None,
        "text",
        "pay the fees",
        0.8,
        make_fields("b", "", None, " Lease"),
        timestamp_at(0),
    ),
    (
        8,
        "2020/b/y.pdf",
        0,
        None,
        "",
        0.79,
        make_fields("B", None, None, "lease"),
        timestamp_at(0),
    ),
    (
        9,
        "2020/b/y.pdf",
        -1,
        "text",
        " \n",
        0.6,
        make_fields("B", "Alder", None, ""),
        timestamp_at(0),
    ),
    (10, "2020/b/y.pdf", 2, "Section_Header", None, 0.51, None, timestamp_at(0)),
    (
        11,
        "no_slash",
        1,
        "section_header",
        "5% \N{KELVIN SIGN}EEP 𝔸",
        1.2,
        None,
        timestamp_at(0),
    ),
    (
        12,
        "no_slash",
        2**31 - 1,
        "text",
        "ÉTÉ keep",
        1.0,
        make_fields("-", None, None, "Unknown"),
        timestamp_at(0),
    ),
    (13, "no_slash", 2**15, "text", "***", 0.9, make_fields(), timestamp_at(0)),
    (14, "no_slash", 2**15 - 1, "text", "été", 0.9, make_fields(), timestamp_at(0)),
    (15, "no_slash", 2**17, "text", "dropped", -inf, make_fields(), timestamp_at(0)),
    (
        16,
        "/ends/",
        2,
        "text",
        " ".join(f"w{n}" for n in range(361)),
        0.85,
        _VALE_LEASE_FIELDS,
        timestamp_at(0),
    ),
    (
        17,
        "/ends/",
        2,
        "text",
        "\n".join(["word"] * 360),
        0.85,
        _VALE_LEASE_FIELDS,
        timestamp_at(0),
    ),
    (
        18,
        "/ends/",
        2**16,
        "text",
        "\x0b".join(["word"] * 200),
        0.85,
        _VALE_LEASE_FIELDS,
        timestamp_at(0),
    ),
    (19, "/ends/", 2**18, "text", "ab!?", None, _VALE_LEASE_FIELDS, timestamp_at(0)),
    (
        20,
        "1999/lost",
        4,
        "text",
        "Ünscored 12",
        None,
        _VALE_LEASE_FIELDS,
        timestamp_at(0),
    ),
    (21, "1999/lost", 2, "figure", "", None, _VALE_LEASE_FIELDS, timestamp_at(0)),
    (-(2**62), "2020/a/x.pdf", 1, "footnote", None, None, None, timestamp_at(0)),
    (
        2**62,
        "2020/a/x.pdf",
        None,
        "section_header",
        "2. End",
        -0.2,
        _VALE_LEASE_FIELDS,
        timestamp_at(0),
    ),
    (
        2**62 + 1,
        "2020/a/x.pdf",
        8,
        "text",
        "last",
        0.0,
        _VALE_LEASE_FIELDS,
        timestamp_at(0),
    ),
)

_REGISTER = _make_rows(
    "path filename contract_type extracted_fields total_elements avg_confidence",
    (
        "2020/a/x.pdf",
        None,
        "Lease",
        make_fields("Vale", " ALDER\t", "birch", "Other"),
        3,
        0.7,
    ),
    ("2020/b/y.pdf", "", "", make_fields("", "Birch", "Cedar"), 99, 0.6999999999999998),
    ("no_slash", "Shown.pdf", None, None, None, None),
    ("old/1", None, "Unknown", make_fields("-", "cedar", "CEDAR"), 1, 0.8125),
    ("old/2", None, "lease", make_fields("Vale", "Élm", "élm"), 2, 0.8125),
    ("old/3/", None, "Lease", make_fields("Vale", " ", "Fir"), 0, 1.25),
    ("old/4", None, "All", make_fields("All", "Birch", "Alder"), 4, 0.69),
    ("old/5", None, "Lease", make_fields("vale", "Gum", None), -1, nan),
)

_INDEX = _make_rows(
    "chunk_id path document_name page_id element_type confidence_score chunk_text embedding",
    (2, "2020/nan/x.pdf", "x.pdf", 1, "text", nan, "Notice of FEES", vector(1)),
    (3, "2020/a/x.pdf", "x.pdf", 4, "title", 0.7, "LEASE", vector(3)),
    (
        4,
        "2020/a/x.pdf",
        "x.pdf",
        3,
        "section_header",
        0.7,
        "1. Old fees",
        vector(0.6, 0.8),
    ),
    (5, "2020/a/x.pdf", "x.pdf", 6, "text", 0.7, " Pay\t\tthe  FEES ", vector(nan)),
    (7, "2020/b/y.pdf", "y.pdf", None, "text", 0.8, "pay the fees", vector(0.8, 0.6)),
    (30, "old/2", None, None, None, None, None, vector(1, 0.1)),
    (31, "unlisted", "", 1, "text", 0.9, " \t", vector(-1)),
    (32, "unlisted", "u", 1, "text", 0.9, "keep fees fees", vector(0, 0, 1e-30)),
    (33, "unlisted", "u", 1, "text", 0.9, "fees_due ²", vector(0, 0, 3e38)),
    (34, "unlisted", "u", 2, "text", 0.9, "Keep it", vector(0, 1)),
    (35, "unlisted", "u", 2, "text", 0.9, "keep it", vector(0, -1)),
    (40, "broken", "b", 1, "text", 0.9, "Été fees", None),
    (41, "broken", "b", 1, "text", 0.9, "été", []),
    (42, "broken", "b", 1, "text", 0.9, "short", [1.0]),
    (43, "broken", "b", 1, "text", 0.9, "hole", vector(1, None)),
    (44, "broken", "b", 1, "text", 0.9, "endless", vector(-inf)),
    (45, "broken", "b", 1, "text", 0.9, "zero", vector(-0.0)),
)

_CHANGES = _make_rows(
    "change_id chunk_id change_type committed_at path page_id element_type confidence_score "
    "chunk_text",
    (5, 2, "delete", timestamp_at(9)),
    (1, 3, "update", timestamp_at(1), "a/new", 1, "text", 0.9, "changed"),
    (2, 2, "update", timestamp_at(2), "a/new", 1, "text", 0.9, "too old to revive"),
    (3, 3, "update", timestamp_at(1), "a/new", 2, None, None, "LEASE"),
    (3, 3, "update", timestamp_at(1), "a/new", 2, None, None, "LEASE"),
    (4, 4, "DELETE", timestamp_at(9)),
    (6, 30, "insert", timestamp_at(3)),
    (
        9,
        50,
        "insert",
        timestamp_at(5),
        "back",
        1,
        "text",
        nan,
        "inserted after a delete",
    ),
    (7, 51, "delete", timestamp_at(4)),
    (8, 50, "delete", timestamp_at(4)),
    (10, 52, "update", timestamp_at(6), "a/"),
    (11, 7, "update", timestamp_at(6), "moved", 1, "text", 0.8, "pay the fees"),
)

_LABELS = _make_rows(
    "label_id element_id clause_type is_correct holdout",
    (1, 7, "payment", False, False),
    (2, 7, "payment", True, False),
    (3, 7, "Other", False, False),
    (4, 5, "payment", True, True),
    (5, 5, "leaked", True, False),
    (6, 6, "other", True, False),
    (7, 2, None, True, False),
    (8, 12, "custody", None, False),
    (9, 1, "other", False, False),
    (10, 999, "payment", True, False),
    (11, 14, "season", True, False),
)

_SEARCH_HITS = _make_hits(
    ("Pay the\n FEES", "y.pdf", None, "text", 0.8125, 0.375),
    (None, None, None, None, None, None),
    ("pay the fees", "y.pdf", None, "text", nan, nan),
    ("100% %s", "Z.pdf", 1, "text", 12.345, -20.0),
    ("far", "x.pdf", 1, "text", -0.0625, 1.4),
    ("farther", "x.pdf", 2, "text", inf, -inf),
)

_REQUESTS = _make_rows(
    "request_id asked_at query_text num_results embedding search_error hits",
    (1, timestamp_at(0), "fees?", 3, vector(1), "", _SEARCH_HITS),
    (1, timestamp_at(0), "fees?", 3, vector(1), "", _SEARCH_HITS),
    (2, timestamp_at(0), " ", None, vector(0, 1), None, _SEARCH_HITS[:1]),
    (3, timestamp_at(0), "", 0, vector(-1), "syncing", _SEARCH_HITS[:1]),
    (4, timestamp_at(0), None, 99, vector(1, 1), None, None),
    (5, timestamp_at(0), "q", 5, None, "Index NOT READY", _SEARCH_HITS[:1]),
    (6, timestamp_at(0), "q", 5, vector(), "timeout", None),
    (7, timestamp_at(0), "q", 5, [1.0], None, []),
    (8, timestamp_at(0), "unanswered", 5, None, None, _SEARCH_HITS[:2]),
    (9, timestamp_at(0), "retried", 5, None, None, _SEARCH_HITS[:2]),
)

_ANSWER = (
    '"the  fees" [Source 1] “made up” [Source 03]"x" [Source 2] "y" [Source 0] "z" [Source 7]'
    ' "" [Source 1] "no gap"[Source 1] [source 2] [Source 1234567890] [Sources 1, 2]'
)

_REPLIES = _make_rows(
    "reply_id request_id replied_at choices model_error",
    (1, 1, timestamp_at(300), _make_choices(_ANSWER, "[Source 9]"), None),
    (2, 2, timestamp_at(0), _make_choices(None), None),
    (3, 9, timestamp_at(7), _make_choices("no citation"), None),
    (1, 1, timestamp_at(300), _make_choices(_ANSWER, "[Source 9]"), None),
    (4, 9, timestamp_at(7), _make_choices("ignored"), ""),
    (5, 9, timestamp_at(-0.000001), [], None),
    (6, 7, timestamp_at(300.000001), None, "overloaded"),
    (7, 404, timestamp_at(1), _make_choices('"orphan" [Source 1]'), None),
    (8, 4, timestamp_at(1), _make_choices('"no hits" [Source 1]'), None),
)

_QUESTIONS = _make_rows(
    "question_id query_text num_results contract_type governing_law embedding",
    (1, "the FEES, the fees", None, None, "All", vector(2)),
    (2, "keep été", 99, "Unknown", "-", vector(0, 1, 1)),
    (3, "lease", 0, "Lease", "Vale", vector(1, 1)),
    (4, "?!", 2, "Charter", None, vector(-1, -1, -1, 9)),
    (5, "", 5, None, None, vector(1)),
    (6, None, 5, None, None, vector(1)),
    (7, "rent fees", 4, None, None, vector(nan)),
    (8, "unheard", 3, "", "", vector(1)),
)

EDGE_CASE_ROWS = {
    "contract_files": [row | {"length": len(row["content"]) or 7} for row in _FILES],
    "contract_elements": _ELEMENTS,
    "contract_register": _REGISTER,
    "clause_index": _INDEX,
    "chunk_changes": _CHANGES,
    "clause_labels": _LABELS,
    "search_requests": _REQUESTS,
    "model_replies": _REPLIES,
    "review_questions": _QUESTIONS,
    "clause_rules": _make_rows(
        "rule_id clause_type phrase",
        (30, "notices", "notice"),
        (10, "copyright", "(C)"),
        (20, "payment", "Fees"),
        (25, "custody", "keep"),
        (26, "payment", "5%"),
        (5, "season", "été"),
        (40, "never", "it's .* \\"),
    ),
    "explorer_filters": _make_rows(
        "filter_id contract_type governing_law risk_score",
        (1, "All", None, "All"),
        (2, "Unknown", "-", None),
        (3, "Unknown", "-", None),
        (4, "", "All", "MEDIUM"),
        (5, "Lease", "Vale", "LOW"),
        (6, "all", None, None),
        (7, None, None, "HIGH"),
    ),
}
