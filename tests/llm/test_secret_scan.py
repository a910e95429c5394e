"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pactmill.llm import queries
from pactmill.llm.secret_scan import (
    CHARACTER_CLASSES,
    peak_entropy,
    redacted,
    scan_documents,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_stored_rows,
    sort_rows,
)

FAKE_SECRET = "q7Xw2LpZr9Tb4VnK8mYc3HsD"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)


def find_known_format_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.ASCII)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *m.span(0 if whole_matches else m.re.groups))
        for kind, matches in matches_by_kind.items()
        for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_secret_spans(spark, texts: list[str], **scan_options) -> list[list[tuple]]:
    findings = scan_documents(
        documents(spark, enumerate(texts)), **scan_options
    ).collect()
    return [[span[:3] for span in spans] for _, spans in sorted(findings)]


def test_stored_documents_match_regex_reference(spark, corpus_dir):
    def build_finding(doc_id: int, text: str | None) -> tuple:
        spans = find_known_format_spans(text or "", whole_matches=True)
        counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(",".join("%s:%d:%d" % span for span in spans).encode())
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest.hexdigest(),
        )

    expected = [
        build_finding(*row)
        for row in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(
        queries.secret_findings(spark, corpus_dir).drop("spans")
    ) == sort_rows(expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f"😀 Token = '{'a' * 24}' secret=short passwd:hunter22"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35,assign:50:65"
    expected = (1, 2, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert queries.secret_findings(spark, str(tmp_path)).collect() == [expected]


def test_known_formats_in_random_texts_match_regex_reference(spark):
    parts = [*"😀é =:'\"\n", "token", "API_KEY", "ſecret", "Passwd", "AKIA"]
    parts += ["7Q" * 8, "0af" * 4, "x."]
    texts = ["".join(random.Random(seed).choices(parts, k=200)) for seed in range(100)]
    texts.append("token=token: abcdefg")
    assert detect_secret_spans(spark, texts, classes=()) == [
        find_known_format_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.name
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    def compute_max_entropy(text: str) -> float:
        size = characters.window
        windows = (Counter(text[i : i + size]) for i in range(len(text) - size + 1))
        return max(
            -sum(n / size * math.log2(n / size) for n in counts.values())
            for counts in windows
        )

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(characters.alphabet[:n], k=18 + 2 * n))
        for n in range(1, 40)
    ]
    df = documents(spark, enumerate(texts))
    actual = dict(df.select("text", peak_entropy(F.col("text"), characters)).collect())
    assert actual == pytest.approx(
        {text: compute_max_entropy(text) for text in texts}, abs=1e-9
    )


def test_detects_secret_after_low_entropy_prefix(spark):
    spans = detect_secret_spans(
        spark,
        [f"😀 {FAKE_SECRET}.", "1a" * 51_194 + FAKE_SECRET, "1a" * 100],
        formats=(),
    )
    assert spans == [[("entropy", 2, 26)], [("entropy", 0, 102_412)], []]


def test_allow_list_suppresses_false_positives(spark):
    false_positives = [
        "9f8c2b1e-47d3-4a6f-b05c-71e3d9a8c246",
        "/usr/local/lib/python/dist-packages/quickjumpingfox",
        "getQuickBrownFoxJumpsOverLazyDog",
        "Zq7Xw2LpZr9TbEXAMPLEKEY4Vn",
        "31415926535897932384626433",
    ]
    assert detect_secret_spans(spark, false_positives, formats=()) == [[]] * len(
        false_positives
    )
    assert all(
        detect_secret_spans(spark, false_positives[1:], formats=(), allow_list=())
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        FAKE_SECRET: "#",
        f"😀 token = '{'0af' * 9}{FAKE_SECRET}' and AKIA{'7Q' * 8}!": "😀 token = '#' and #!",
    }
    result_df = documents(spark, enumerate(cases)).select("text", redacted("text", "#"))
    assert dict(result_df.collect()) == cases


def test_detects_and_redacts_thousands_of_secrets_in_one_text(spark):
    text = f"😀 {prose('filler', 20)} password=hunter22 " * 3_000
    assert detect_secret_spans(spark, [text]) == [find_known_format_spans(text)]
    ((redacted_text,),) = (
        documents(spark, [(1, text)]).select(redacted("text", "#")).collect()
    )
    assert redacted_text == text.replace("hunter22", "#")


def test_edge_case_rows_and_empty_input(spark):
    findings_df = scan_documents(documents(spark, EDGE_CASE_DOCUMENTS), formats=())
    assert sort_rows(findings_df) == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert scan_documents(documents(spark, [])).collect() == []
