import random
from collections import Counter
from math import nan

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pactmill.functions.guarded import safe_call
from pactmill.functions.scores import risk_tier, distance_to_similarity
from pactmill.functions.text import base_name, format_percent
from pactmill.functions.words import count_words

TEXTS = st.lists(
    st.none() | st.text("abAB1 \t\n.-_²ÉéΣİß𝔸中\N{NO-BREAK SPACE}", max_size=30)
)


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(0, 2))
def test_word_counts_match_regex_reference(texts, offset):
    counts = count_words(pa.array(texts, pa.string())[offset:])
    actual = [Counter() for _ in texts[offset:]]
    for text_idx, word_idx, count in zip(counts.text, counts.word, counts.count):
        actual[text_idx][counts.vocabulary[word_idx].as_py()] = count
    token_lists = (
        regex.findall(r"[\p{L}\p{Nd}]+", text or "") for text in texts[offset:]
    )
    assert actual == [Counter(map(str.lower, tokens)) for tokens in token_lists]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_sparse_product_matches_dense_product(texts):
    counts = count_words(pa.array(texts, pa.string()))
    dense = np.zeros((len(texts), len(counts.vocabulary)))
    dense[counts.text, counts.word] = counts.count
    matrix = (
        np.random.default_rng(0)
        .integers(-9, 9, (len(counts.vocabulary), 3))
        .astype(float)
    )
    assert np.array_equal(counts.times(matrix, counts.count), dense @ matrix)


@pytest.mark.parametrize("decimals", [0, 1])
def test_format_percent_matches_python_formatting(spark, decimals):
    rng = random.Random(0)
    values = [step / 2000 for step in range(-50, 2200)] + [
        rng.uniform(0, 99) for _ in range(500)
    ]
    actual = evaluate(spark, format_percent(F.col("x"), decimals), values, "double")
    assert actual == [f"{value:.{decimals}%}" for value in values]


def test_risk_tier_boundaries(spark):
    means = [0.69, (0.7 + 0.7 + 0.7) / 3, 0.84, 0.85, None, nan]
    expected = ["HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW", "LOW"]
    assert evaluate(spark, risk_tier("x"), means, "double") == expected


def test_similarity_is_clamped_at_zero_with_no_upper_bound(spark):
    actual = evaluate(
        spark,
        distance_to_similarity(F.col("x")),
        [0.25, 1.4, -1.0, None, nan],
        "double",
    )
    assert actual == [0.75, 0.0, 2.0, 1.0, 0.0]


def test_safe_call_returns_errors_for_exceptions_and_invalid_results(spark):
    results = {"good": "fine", "none": None, "number": 7, "half a character": "\ud800"}
    call = safe_call(results.__getitem__, "string", "x")
    success, *failures = evaluate(spark, call, [*results, "raises"], "string")
    assert tuple(success) == ("fine", None)
    assert all(failure.result is None and failure.error for failure in failures)


def test_base_name_returns_last_path_segment(spark):
    actual = evaluate(spark, base_name("x"), ["a/b.pdf", "b.pdf", "a/", None], "string")
    assert actual == ["b.pdf", "b.pdf", "", None]
