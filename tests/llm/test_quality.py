import base64
import random
import zlib

import numpy as np
import pytest

from pactmill.llm import queries
from pactmill.llm.label_model import LabelModel
from pactmill.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    Words,
    apply_labellers,
    build_character_kind_table,
)
from pactmill.llm.quality import (
    QualityModel,
    classify_documents,
    drop_low_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_stored_rows,
    sort_rows,
)


def make_corrupted_text(seed: int) -> str:
    """Generate low-quality test text by applying one of three corruptions."""
    corruptions = [
        lambda word: word.upper() + "!!",
        lambda word: f"{word} " * 9,
        lambda word: word + "#$",
    ]
    return " ".join(map(corruptions[seed % 3], prose(seed, 70).split()))


def make_unspaced_junk(seed: int) -> str:
    """Generate a repeated ASCII letter, a repeated CJK character or a random Base64 blob."""
    size = 1_000 + seed
    blob = base64.b64encode(random.Random(seed).randbytes(size)).decode()
    return [chr(ord("a") + seed % 26) * size, chr(0x4E00 + seed) * size, blob][seed % 3]


def make_caseless_prose(seed: int) -> str:
    """Generate synthetic prose in Hebrew letters, or in Chinese characters without spaces."""
    text = prose(seed, 120).lower()
    if seed % 2:
        return "".join(
            chr(0x5D0 + ord(char) % 27) if char.isalpha() else char for char in text
        )
    return "".join(
        chr(0x4E00 + zlib.crc32(word.encode()) % 3_000) + "。" * word.endswith(".")
        for word in text.split()
    )


def make_corpus(doc_ids: range) -> list[tuple]:
    return [
        (n, make_corrupted_text(n) if n % 5 == 0 else prose(n, 20 + n % 150))
        for n in doc_ids
    ]


def test_predictions_match_held_out_manual_labels(spark, data_dir):
    predictions = {
        row.doc_id: row.keep
        for row in queries.quality_scores(spark, data_dir).collect()
    }
    labels = read_stored_rows(data_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        assert (
            np.mean(
                [predictions[key] == label for key, label in labels if label == quality]
            )
            > 0.97
        )
    texts = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert {predictions[key] for key, text in texts if len(text.split()) < 10} == {True}


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    true_labels = rng.choice([BAD, GOOD], (50_000, 1), p=[0.3, 0.7])
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.1] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    is_good = true_labels[:, 0] == GOOD
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.04
    )


def test_labeller_votes_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for _, text in EDGE_CASE_DOCUMENTS + make_corpus(range(16))
    ]
    char_kinds = build_character_kind_table()
    unbatched_votes = [
        apply_labellers(Words([text], char_kinds), LABELLERS)[0] for text in texts
    ]
    assert np.array_equal(
        apply_labellers(Words(texts, char_kinds), LABELLERS), unbatched_votes
    )


def test_model_trained_on_bounded_sample_generalizes_to_unseen_documents(spark):
    train_df = documents(spark, make_corpus(range(600)))
    model = train_quality_model(train_df, training_rows=200)
    test_df = documents(spark, make_corpus(range(1_000, 1_100)))
    filtered_df = drop_low_quality(test_df, model)
    assert filtered_df.columns == test_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1_000, 1_100) if n % 5
    ]
    retrained_model = train_quality_model(train_df.repartition(3), training_rows=200)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_all_labellers_accept_caseless_and_unspaced_prose():
    texts = [make_caseless_prose(seed).encode() for seed in range(20)]
    assert (
        apply_labellers(Words(texts, build_character_kind_table()), LABELLERS) == GOOD
    ).all()


def test_drops_unspaced_junk_and_keeps_unspaced_prose(spark):
    def make_mixed_corpus(doc_ids: range) -> list[tuple]:
        return [
            (n, make_unspaced_junk(n) if n % 5 == 0 else make_caseless_prose(n))
            for n in doc_ids
        ]

    model = train_quality_model(
        documents(spark, make_corpus(range(300)) + make_mixed_corpus(range(300, 600)))
    )
    filtered_df = drop_low_quality(
        documents(spark, make_mixed_corpus(range(1_000, 1_100))), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1_000, 1_100) if n % 5
    ]


def test_model_save_and_load_round_trip(spark, tmp_path):
    model = train_quality_model(documents(spark, make_corpus(range(100))))
    path = f"{tmp_path}/model"
    model.save(spark, path)
    loaded = QualityModel.load(spark, path)
    assert np.array_equal(loaded.weights, model.weights)
    assert (loaded.bias, loaded.accuracies) == (model.bias, model.accuracies)


def test_drops_no_rows_from_clean_corpus(spark):
    clean_df = documents(spark, [(n, prose(n, 1 + n % 120)) for n in range(600)])
    assert drop_low_quality(clean_df, train_quality_model(clean_df)).count() == 600


def test_scores_every_edge_case_row(spark):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    scored_df = classify_documents(df, train_quality_model(df))
    expected = [
        (doc_id, bool((text or "").strip())) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(scored_df.selectExpr("doc_id", "quality_score > 0")) == sort_rows(
        expected
    )


def test_model_trained_on_empty_input_keeps_every_text(spark):
    model = train_quality_model(documents(spark, []))
    assert classify_documents(documents(spark, []), model).collect() == []
    assert sort_rows(classify_documents(documents(spark, [(1, "Hi")]), model)) == [
        (1, 0.5, True)
    ]
