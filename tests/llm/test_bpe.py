import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from pactmill.llm import bpe, queries
from pactmill.llm.bpe import Vocabulary, decode_documents, encode_documents
from pactmill.llm.word_split import split_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_stored_rows,
    table,
    sort_rows,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def tiktoken_encoder(vocabulary: Vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def assert_encodes_like_tiktoken(
    spark, vocabulary: Vocabulary, texts: list[str]
) -> None:
    encoded_df = encode_documents(documents(spark, enumerate(texts)), vocabulary)
    assert dict(encoded_df.collect()) == dict(
        enumerate(map(tiktoken_encoder(vocabulary), texts))
    )


def test_stored_documents_match_tiktoken_and_round_trip(spark, vocabulary, corpus_dir):
    encode = tiktoken_encoder(vocabulary)

    def compute_checksums(doc_id: int, text: str) -> tuple:
        token_ids = np.array(encode(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (token_ids, text.encode())
        )
        return doc_id, len(token_ids), *digests

    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [compute_checksums(doc_id, text or "") for doc_id, text in rows]
    assert sort_rows(queries.token_checksums(spark, corpus_dir)) == sort_rows(expected)


@pytest.mark.usefixtures("tiny_limits")
def test_random_texts_match_tiktoken_with_small_word_cache(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 150)
    parts = [
        *"ae 1\n\t=é漢😀\x1c\x85\xa0\0²",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "a" * 70,
        "  ",
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=seed)) for seed in range(60)]
    assert_encodes_like_tiktoken(spark, vocabulary, [*[""] * 5, *texts])


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_vocab = Vocabulary.of({bytes([byte]): byte for byte in range(256)}, pattern)
    [words] = split_words(pa.array([all_chars.encode()]), pattern)
    assert set("".join(words)) == set(
        bytes(tiktoken_encoder(byte_vocab)(all_chars)).decode()
    )


def test_recent_unicode_letters_and_digits_split_like_symbols(spark, vocabulary):
    texts = [
        f"the{char}'s {char}.) 12{char}'ll" for char in "\u088f\U00011de0\U000323b0"
    ]
    assert_encodes_like_tiktoken(spark, vocabulary, [*texts, "it's plain"])


def test_encodes_words_at_and_above_max_sql_word_length(spark, vocabulary):
    lengths = [bpe.MAX_SQL_WORD_LENGTH, bpe.MAX_SQL_WORD_LENGTH + 1, 20_000]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("etaoin", "=")
    ]
    assert_encodes_like_tiktoken(spark, vocabulary, texts)


def test_ties_merge_leftmost_pair_with_shuffled_ranks(spark):
    rng = random.Random(3)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    vocabulary = Vocabulary.of({token: rank for rank, token in enumerate(tokens)})
    texts = [
        "".join(rng.choices("ab", k=length)) for length in [*range(1, 30), 400] * 3
    ]
    assert_encodes_like_tiktoken(spark, vocabulary, texts)


def test_edge_case_rows_round_trip(spark, vocabulary):
    encoded_df = encode_documents(documents(spark, EDGE_CASE_DOCUMENTS), vocabulary)
    expected = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert sort_rows(decode_documents(encoded_df, vocabulary)) == sort_rows(expected)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate([None, [], [64, 64], [64, None], [10**6], [-1, 64]])
    decoded_df = decode_documents(
        table(spark, rows, "doc_id int, token_ids array<int>"), vocabulary
    )
    assert [content for _, content in sorted(decoded_df.collect())] == [
        b"",
        b"",
        b"aa",
        *[None] * 3,
    ]


def test_empty_input(spark, vocabulary):
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of({b"a": 0})
