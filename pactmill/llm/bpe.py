"""Byte-level byte pair encoding (Sennrich et al., 2016), run as recursive SQL inside each task.

Each partition opens its own in-memory DuckDB. Texts are split into words, and words missing from
the partition's cache are exploded to one row per byte. A recursive query joins adjacent tokens
with the merge table and merges each word's leftmost lowest-rank pair until no mergeable pair
remains. Decoding joins token ids with the vocabulary and concatenates their bytes in order.
"""

import base64
import hashlib
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import count, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.functions.matrices import expand_ranges
from pactmill.llm.batches import (
    select_ids_and_bytes,
    limit_arrow_batch_size,
    runs_to_lists,
    counts_to_offsets,
    iter_slices_by_bytes,
)
from pactmill.llm.word_split import split_words

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenisation regex for the default vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token, the next token and their merged token. A merge drops the pair's first row,
# stores the merged token in the second, and updates `next` on the preceding row.
MERGE_PAIRS_SQL = """
WITH RECURSIVE pieces(word, start, stop, token, next, merged, settled) AS (
    SELECT word, start, start + 1, token, next, merged, false
    FROM word_bytes LEFT JOIN merges USING (token, next)
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((merged::BIGINT << 32) | (start << 16) | stop) AS pair
            FROM pieces
            WHERE merged IS NOT NULL
            GROUP BY word
        ),
        best AS (
            SELECT word, (pair >> 32)::INT AS token,
                   ((pair >> 16) & 65535)::INT AS start, (pair & 65535)::INT AS stop
            FROM lowest
        ),
        contracted AS (
            SELECT word,
                   if(piece.start = best.stop, best.start, piece.start) AS start,
                   piece.stop,
                   if(piece.start = best.stop, best.token, piece.token) AS token,
                   if(piece.stop = best.start, best.token, piece.next) AS next,
                   best.token IS NULL AS settled
            FROM pieces AS piece LEFT JOIN best USING (word)
            WHERE NOT piece.settled AND piece.start IS DISTINCT FROM best.start
        )
        SELECT word, start, stop, token, next, merged, settled
        FROM contracted LEFT JOIN merges USING (token, next)
    )
)
SELECT word, token FROM pieces WHERE settled ORDER BY word, start
"""

CONCAT_BYTES_SQL = """
SELECT document, unhex(string_agg(hex, '' ORDER BY position)) AS content, count(hex) AS known
FROM token_rows LEFT JOIN vocabulary USING (token)
GROUP BY document
"""

# The query rewrites a word once per merge, which is quadratic. Longer words use a heap instead.
MAX_SQL_WORD_LENGTH = 256

_REMEMBERED_WORDS = 500_000
_TEXT_BATCH_BYTES = 1 << 21
_WORD_BATCH_BYTES = 1 << 18
_TOKEN_BATCH_SIZE = 1 << 18


class Vocabulary(NamedTuple):
    """BPE token ranks, which also serve as token ids, and the pre-tokenisation pattern."""

    ranks: dict[bytes, int]
    pattern: str
    merge_table: pa.Table
    token_table: pa.Table

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from ranks. Two tokens merge if their concatenation is a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T.copy())
        tokens = {
            "token": pa.array(ranks.values(), pa.int32()),
            "hex": [*map(bytes.hex, ranks)],
        }
        merge_table = pa.table(columns, ["token", "next", "merged"])
        return cls(dict(ranks), pattern, merge_table, pa.table(tokens))

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        lines = map(bytes.split, path.read_bytes().strip().splitlines())
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and untruncated ``token_ids``, which are empty for null or empty text.

    Special tokens are treated as ordinary text. Duplicate rows and null ids are preserved.
    """

    def encode(codec: _Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"token_ids": codec.encode(batch["text"])}

    return _map_with_codec(
        select_ids_and_bytes(documents), vocabulary, encode, "token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of each row's ``token_ids``.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """

    def decode(codec: _Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"decoded": codec.decode(batch["token_ids"])}

    token_ids = F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
    df = limit_arrow_batch_size(encoded).select(
        F.col("doc_id").cast("bigint"), token_ids
    )
    return _map_with_codec(df, vocabulary, decode, "decoded binary")


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode documents in one pass, for round-trip validation of the token ids.

    Also returns ``ids_sha256``, the checksum of the ids as little-endian 32-bit integers.
    """

    def round_trip(codec: _Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = codec.encode(batch["text"])
        packed = ids.values.to_numpy().astype("<u4")
        bounds = pairwise(ids.offsets.to_pylist())
        checksums = [
            hashlib.sha256(packed[start:stop]).hexdigest() for start, stop in bounds
        ]
        return {
            "token_ids": ids,
            "ids_sha256": pa.array(checksums),
            "decoded": codec.decode(ids),
        }

    output_schema = "token_ids array<int>, ids_sha256 string, decoded binary"
    return _map_with_codec(
        select_ids_and_bytes(documents), vocabulary, round_trip, output_schema
    )


def _map_with_codec(
    df: DataFrame, vocabulary: Vocabulary, batch_fn: Callable, output_schema: str
) -> DataFrame:
    # A plain tuple can be unpickled on executors that do not have this package.
    vocabulary_broadcast = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run_codec(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, and its queries are too small to need a spill directory.
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            codec = _Codec(database, Vocabulary(*vocabulary_broadcast.value))
            for batch in batches:
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"]} | batch_fn(codec, batch)
                )

    return df.mapInArrow(run_codec, f"doc_id bigint, {output_schema}")


class _Codec:
    """Per-partition BPE codec backed by DuckDB, with a cache of recently encoded words."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        database.from_arrow(vocabulary.merge_table).create("merges")
        database.from_arrow(vocabulary.token_table).create("vocabulary")
        self._database = database
        self._ranks = vocabulary.ranks
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = vocabulary.pattern
        self._forget_words()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        encoded_chunks = [
            self._encode(texts[chunk])
            for chunk in iter_slices_by_bytes(texts, _TEXT_BATCH_BYTES)
        ]
        return pa.concat_arrays(encoded_chunks)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any id is out of vocabulary."""
        doc_indices = pc.list_parent_indices(token_ids)
        positions = np.arange(len(doc_indices), dtype=np.int32)
        rows = pa.table(
            {
                "document": doc_indices,
                "position": positions,
                "token": token_ids.flatten(),
            }
        )
        unknown_counts = pc.list_value_length(token_ids).to_pylist()
        contents = [bytearray() for _ in unknown_counts]
        for batch in rows.to_batches(_TOKEN_BATCH_SIZE):
            decoded = self._query(CONCAT_BYTES_SQL, "token_rows", batch)
            for doc_index, content, known_count in zip(*decoded.to_pydict().values()):
                contents[doc_index] += content or b""
                unknown_counts[doc_index] -= known_count
        return pa.array(contents, pa.binary(), mask=np.array(unknown_counts, bool))

    def _forget_words(self) -> None:
        self._word_numbers = defaultdict(count().__next__)
        self._word_tokens = pa.array([], pa.list_(pa.int32()))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._word_numbers) > _REMEMBERED_WORDS:
            self._forget_words()
        get_word_id = self._word_numbers.__getitem__
        word_ids = [
            np.fromiter(map(get_word_id, words), np.int32)
            for words in split_words(texts, self._pattern)
        ]
        uncached_words = pa.array(
            islice(self._word_numbers, len(self._word_tokens), None), pa.binary()
        )
        for chunk in iter_slices_by_bytes(uncached_words, _WORD_BATCH_BYTES):
            new_tokens = self._encode_words(uncached_words[chunk].to_pylist())
            self._word_tokens = pa.concat_arrays([self._word_tokens, new_tokens])

        tokens_by_word = self._word_tokens.take(np.concatenate(word_ids))
        word_offsets = counts_to_offsets([len(ids) for ids in word_ids])
        return pa.ListArray.from_arrays(
            tokens_by_word.offsets.take(word_offsets), tokens_by_word.values
        )

    def _encode_words(self, words: Sequence[bytes]) -> pa.ListArray:
        """Encode each word. A word in the vocabulary maps to one token, regardless of the merges."""
        python_encoded = {
            i: (
                [self._ranks[word]]
                if word in self._ranks
                else _merge_pairs_with_heap(word, self._ranks)
            )
            for i, word in enumerate(words)
            if word in self._ranks or len(word) > MAX_SQL_WORD_LENGTH
        }
        sql_indices = [i for i in range(len(words)) if i not in python_encoded]
        sql_encoded = self._contract([words[i] for i in sql_indices])
        combined = pa.concat_arrays(
            [sql_encoded, pa.array(python_encoded.values(), sql_encoded.type)]
        )
        return combined.take(np.argsort([*sql_indices, *python_encoded]))

    def _contract(self, words: Sequence[bytes]) -> pa.ListArray:
        lengths = np.array([len(word) for word in words], np.int64)
        word_ids = np.arange(len(words), dtype=np.int32)
        starts = expand_ranges(0, lengths).astype(np.int32)
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        word_bytes = {
            "word": np.repeat(word_ids, lengths),
            "start": starts,
            "token": tokens,
            "next": pa.array(np.roll(tokens, -1), mask=np.roll(starts, -1) == 0),
        }
        pieces = self._query(MERGE_PAIRS_SQL, "word_bytes", pa.record_batch(word_bytes))
        word, token = (column.to_numpy() for column in pieces.columns)
        return runs_to_lists(token, np.searchsorted(word, word_ids))

    def _query(self, sql: str, name: str, batch: pa.RecordBatch) -> pa.Table:
        self._database.register(name, pa.table(batch))
        return self._database.sql(sql).to_arrow_table()


def _merge_pairs_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as ``MERGE_PAIRS_SQL``, in the same order, in O(n log n) time."""
    size = len(word)
    # Pieces form a doubly linked list indexed by start offset. A stop of zero marks a removed piece.
    stops = array("i", range(1, size + 2))
    previous = array("i", range(-1, size))

    def get_pair_key(start: int) -> int | None:
        """Pack the pair's rank and start offset into a heap key, or return None if it cannot merge."""
        if start < 0 or not 0 < stops[start] < size:
            return None
        rank = ranks.get(word[start : stops[stops[start]]])
        return None if rank is None else rank * size + start

    heap = [key for key in map(get_pair_key, range(size)) if key is not None]
    heapq.heapify(heap)
    while heap:
        min_key = heapq.heappop(heap)
        start = min_key % size
        if get_pair_key(start) == min_key:
            middle = stops[start]
            stops[start], stops[middle] = stops[middle], 0
            previous[stops[start]] = start
            for key in {get_pair_key(previous[start]), get_pair_key(start)} - {None}:
                heapq.heappush(heap, key)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops[:size]) if stop]
