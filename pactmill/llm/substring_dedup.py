"""Exact substring deduplication across documents (Lee et al., 2022).

Duplicate substrings are adjacent in the corpus's suffix array, which is built from a prefix-free
parse in buckets of bounded size:

1. Parse the documents and shuffle their trigger hashes. A phrase whose trigger occurs in no other
   document cannot be part of a duplicate, so it is pruned. Exact duplicates of an earlier
   document also skip the next step, since their whole text is removed.
2. Partition the remaining phrases by trigger. Each bucket sorts its suffixes and emits those that
   share a prefix with a suffix of an earlier document.
3. Remove the resulting spans from their documents.

To avoid skew, each task deduplicates its own batch before the shuffle, and the suffixes of a hot
trigger are partitioned individually, so no passage can overload a bucket.
"""

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.functions.matrices import expand_ranges, find_run_starts
from pactmill.llm import prefix_free
from pactmill.llm.batches import (
    select_ids_and_bytes,
    runs_to_lists,
    counts_to_offsets,
    reduce_over_runs,
)
from pactmill.llm.parcels import shuffle_by_key
from pactmill.llm.prefix_free import Contexts
from pactmill.scale.joins import find_rows_with_duplicate_keys
from pactmill.sources.scratch import stage

# Per-task working set sizes: bytes to parse, bytes to count triggers for, and phrases to sort.
BLOCK_BYTES = settings.Setting("spark.pactmill.llm.parseBlockBytes", 2 << 20)
TRIGGER_BUCKET_BYTES = settings.Setting(
    "spark.pactmill.llm.triggerBucketBytes", 12 << 20
)
BUCKET_PHRASES = settings.Setting("spark.pactmill.llm.bucketPhrases", 60_000)

# Expected count, in the hot key sample, of a trigger that fills half a bucket.
_TARGET_SAMPLE_HITS = 50

_TRIGGER_RECORD = pa.schema(
    {"mark": pa.int32(), "doc_id": pa.int64(), "settled": pa.bool_()}
)

# A record with a null context is a span of ``length`` bytes already known to be a duplicate.
_PHRASE_RECORD = pa.schema(
    {
        "context": pa.binary(),
        "lead": pa.int32(),
        "length": pa.int32(),
        "doc_id": pa.int64(),
        "checksum": pa.uint32(),
        "starts": pa.list_(pa.int32()),
    }
)

_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>,
    kept binary"""


class _Places(NamedTuple):
    """Byte offsets in documents. The checksum distinguishes different texts with the same id."""

    doc_id: np.ndarray
    checksum: np.ndarray
    offset: np.ndarray

    def take(self, indices: np.ndarray, shift: np.ndarray | int = 0) -> "_Places":
        return _Places(
            self.doc_id[indices], self.checksum[indices], self.offset[indices] + shift
        )


def remove_duplicate_substrings(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (start and exclusive end) and
    the ``kept`` bytes of every row. Substrings are matched on the UTF-8 bytes of the original
    input, so a span boundary can fall inside a character.

    Null text is treated as empty. Rows with equal ids are not deduplicated against each other, so
    repeats within a document are kept and duplicate rows get identical results. A row with a null
    id is left unchanged and excluded from matching.
    """
    if min_bytes < prefix_free.MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {prefix_free.MIN_DEPTH}")
    texts = select_ids_and_bytes(documents)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    summary = F.struct(
        digest, F.crc32("text").alias("checksum"), F.length("text").alias("size")
    )
    summaries = stage(
        texts.where("doc_id IS NOT NULL").select("doc_id", summary.alias("text"))
    )
    total_bytes = summaries.agg(F.sum("text.size")).first()[0] or 0

    exact_duplicates = stage(_find_exact_duplicates(summaries, min_bytes))
    shared_triggers = stage(_find_shared_triggers(texts, total_bytes, min_bytes))
    spans = _find_duplicate_spans(
        texts, shared_triggers, exact_duplicates, min_bytes
    ).union(exact_duplicates)
    span_struct = F.struct("checksum", "span")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(span_struct).alias("reports")
    )
    # This join reuses the shuffle of the texts from the join in _find_duplicate_spans.
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_exact_duplicates(summaries: DataFrame, depth: int) -> DataFrame:
    """Return ``doc_id``, ``checksum`` and ``size`` of ids whose only text equals an earlier one."""
    by_id = summaries.groupBy("doc_id").agg(
        F.min("text").alias("low"), F.max("text").alias("high")
    )
    candidates = by_id.where(f"low = high AND low.size >= {depth}").select(
        "doc_id", "low.*"
    )
    duplicates = find_rows_with_duplicate_keys(
        candidates, ["digest"], F.min("doc_id").alias("earliest")
    )
    return duplicates.where("doc_id > earliest").select("doc_id", "checksum", "size")


def _find_shared_triggers(texts: DataFrame, total_bytes: int, depth: int) -> DataFrame:
    """Return ``doc_id`` and ``mark`` (a short hash) of each trigger found in multiple documents."""
    num_buckets = _bucket_count(texts, total_bytes, TRIGGER_BUCKET_BYTES)
    block_bytes = BLOCK_BYTES.value_for(texts)

    def map_triggers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for _, positions, keys in _parse_batch(batch, depth, block_bytes):
                order = np.argsort(keys, kind="stable")
                order = order[find_run_starts(keys[order], positions.doc_id[order])]
                first_idx = np.sort(order[find_run_starts(keys[order])])
                shared_idx = np.sort(
                    order[_in_several_documents(keys[order], positions.doc_id[order])]
                )
                output_idx = np.append(first_idx, shared_idx)
                is_known_shared = np.arange(len(output_idx)) >= len(first_idx)
                partition_keys = np.append(
                    _partition_key(keys[first_idx]), positions.doc_id[shared_idx]
                )
                columns = [
                    _short_hash(keys[output_idx]),
                    positions.doc_id[output_idx],
                    is_known_shared,
                ]
                yield pa.record_batch(columns, _TRIGGER_RECORD), partition_keys

    def reduce_triggers(records: pa.RecordBatch) -> pa.Table:
        hashes = records["mark"].to_numpy()
        doc_ids = records["doc_id"].to_numpy()
        order = np.argsort(hashes)
        is_known_shared = records["settled"].to_numpy(zero_copy_only=False)[order]
        shared_idx = order[
            is_known_shared | _in_several_documents(hashes[order], doc_ids[order])
        ]
        return pa.table(records.select(["doc_id", "mark"]).take(np.sort(shared_idx)))

    texts_with_id = texts.where("doc_id IS NOT NULL")
    return shuffle_by_key(
        texts_with_id,
        map_triggers,
        _TRIGGER_RECORD,
        num_buckets,
        reduce_triggers,
        "doc_id bigint, mark int",
    )


def _find_duplicate_spans(
    texts: DataFrame,
    shared_triggers: DataFrame,
    exact_duplicates: DataFrame,
    depth: int,
) -> DataFrame:
    """Return ``doc_id``, ``checksum`` and ``span`` (offset * 2**32 + length) of each duplicate."""
    num_buckets = _bucket_count(texts, shared_triggers.count(), BUCKET_PHRASES)
    hot_keys = _find_hot_keys(
        shared_triggers, BUCKET_PHRASES.value_for(texts) / 2, 2 * num_buckets
    )
    block_bytes = BLOCK_BYTES.value_for(texts)

    def map_phrases(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in map(pa.RecordBatch.drop_null, batches):
            shared_hashes = batch["marks"].flatten()
            for contexts, positions, keys in _parse_batch(batch, depth, block_bytes):
                is_shared = pc.is_in(_short_hash(keys), shared_hashes).to_numpy(
                    zero_copy_only=False
                )
                is_hot = np.isin(_short_hash(keys), hot_keys)
                cold_idx = np.flatnonzero(is_shared & ~is_hot)
                yield _build_phrase_records(
                    contexts.take(cold_idx), positions.take(cold_idx), keys[cold_idx]
                )
                hot_idx = np.flatnonzero(is_shared & is_hot)
                for chunk in np.array_split(
                    hot_idx, 1 + len(hot_idx) * depth**2 // (8 * block_bytes)
                ):
                    yield _build_phrase_records(
                        *_expand_suffixes(contexts, positions, chunk, depth)
                    )

    hashes_by_doc = shared_triggers.groupBy("doc_id").agg(
        F.collect_list("mark").alias("marks")
    )
    return shuffle_by_key(
        texts.join(
            hashes_by_doc.join(exact_duplicates, "doc_id", "left_anti"),
            "doc_id",
            "left",
        ),
        map_phrases,
        _PHRASE_RECORD,
        num_buckets,
        lambda records: _find_spans_in_bucket(records, depth),
        "doc_id bigint, checksum bigint, span bigint",
    )


def _bucket_count(df: DataFrame, total: int, bucket_size: settings.Setting) -> int:
    return max(
        total // bucket_size.value_for(df) + 1,
        settings.SHUFFLE_PARTITIONS.value_for(df),
    )


def _find_hot_keys(
    shared_triggers: DataFrame, doc_threshold: float, max_keys: int
) -> np.ndarray:
    """Sample for hashes in over ``doc_threshold`` documents. Errors affect only load balancing."""
    fraction = min(1.0, _TARGET_SAMPLE_HITS / doc_threshold)
    sample = shared_triggers.sample(fraction, seed=0)
    hot_keys = (
        sample.groupBy("mark").count().where(F.col("count") > fraction * doc_threshold)
    )
    return np.array(
        [row.mark for row in hot_keys.orderBy(F.desc("count")).take(max_keys)], np.int32
    )


def _parse_batch(
    batch: pa.RecordBatch, depth: int, block_bytes: int
) -> Iterator[tuple[Contexts, _Places, np.ndarray]]:
    """Yield the contexts, their positions and their trigger hashes for each block of text."""
    for block in _blocks(batch, block_bytes, depth - 1):
        *origins, chunks = zip(*block)
        data = np.frombuffer(b"".join(chunks), np.uint8)
        offsets = counts_to_offsets([len(chunk) for chunk in chunks])
        contexts, chunk = prefix_free.parse(data, offsets, depth)
        positions = _Places(*np.array(origins, np.int64)).take(
            chunk, contexts.start - offsets[chunk]
        )
        trigger_starts = contexts.start + contexts.lead
        width = prefix_free.max_trigger_width(depth)
        yield contexts, positions, prefix_free.hash_strings(data, trigger_starts, width)


def _blocks(batch: pa.RecordBatch, size: int, overlap: int) -> Iterator[list[tuple]]:
    """Yield lists of (id, checksum, offset, bytes), splitting long texts into overlapping chunks."""
    block, buffered_bytes = [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        checksum = zlib.crc32(text)
        for offset in range(0, len(text) - overlap, size):
            block.append(
                (doc_id, checksum, offset, text[offset : offset + size + overlap])
            )
            buffered_bytes += len(block[-1][-1])
            if buffered_bytes >= size:
                yield block
                block, buffered_bytes = [], 0
    if block:
        yield block


def _short_hash(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32)


def _partition_key(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).astype(np.int64)


def _in_several_documents(sorted_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    starts = find_run_starts(sorted_keys)
    return reduce_over_runs(np.minimum, doc_ids, starts) != reduce_over_runs(
        np.maximum, doc_ids, starts
    )


def _expand_suffixes(
    contexts: Contexts, positions: _Places, indices: np.ndarray, depth: int
) -> tuple[Contexts, _Places, np.ndarray]:
    """Expand the selected contexts into one per suffix, keyed by a hash of its ``depth`` bytes."""
    counts = contexts.length[indices] - depth + 1
    parent_idx = np.repeat(indices, counts)
    shift = expand_ranges(0, counts)
    start = contexts.start[parent_idx] + shift
    lead = contexts.lead[parent_idx] - shift
    suffixes = Contexts(contexts.data, start, np.full(len(start), depth), lead)
    return (
        suffixes,
        positions.take(parent_idx, shift),
        prefix_free.hash_strings(contexts.data, start, depth),
    )


def _build_phrase_records(
    contexts: Contexts, positions: _Places, keys: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Build one record per distinct context for its earliest document, and spans for later ones."""
    strings = contexts.to_arrow()
    context_ids = strings.dictionary_encode().indices.to_numpy()
    order = np.lexsort((positions.checksum, positions.doc_id, context_ids))
    doc_ids = positions.doc_id[order]
    is_later = doc_ids > reduce_over_runs(
        np.minimum, doc_ids, find_run_starts(context_ids[order])
    )
    earliest_idx = order[~is_later]
    later_idx = order[is_later]
    starts = find_run_starts(
        context_ids[earliest_idx], positions.checksum[earliest_idx]
    )
    first_idx = earliest_idx[starts]
    spans, span_lengths = _merge_spans(
        positions.take(later_idx), contexts.length[later_idx]
    )

    columns = [
        pa.concat_arrays(
            [strings.take(first_idx), pa.nulls(len(span_lengths), pa.binary())]
        ),
        np.append(contexts.lead[first_idx], np.zeros_like(span_lengths)),
        np.append(np.zeros_like(first_idx), span_lengths),
        np.append(positions.doc_id[first_idx], spans.doc_id),
        np.append(positions.checksum[first_idx], spans.checksum),
        runs_to_lists(
            np.append(positions.offset[earliest_idx], spans.offset).astype(np.int32),
            np.append(starts, len(earliest_idx) + np.arange(len(span_lengths))),
        ),
    ]
    return pa.record_batch(columns, _PHRASE_RECORD), np.append(
        _partition_key(keys[first_idx]), spans.doc_id
    )


def _find_spans_in_bucket(records: pa.RecordBatch, depth: int) -> pa.Table:
    """Return the spans in a bucket's records that also occur in an earlier document."""
    begin = np.zeros(len(records), np.int64)
    end = records["length"].to_numpy().astype(np.int64)
    has_context = records["context"].is_valid().to_numpy(zero_copy_only=False)
    if has_context.any():
        begin[has_context], end[has_context] = _find_duplicate_ranges(
            records.filter(has_context), depth
        )

    parent_idx = pc.list_parent_indices(records["starts"]).to_numpy()
    is_duplicate = (begin < end)[parent_idx]
    parent_idx = parent_idx[is_duplicate]
    offsets = records["starts"].flatten().to_numpy()[is_duplicate] + begin[parent_idx]
    text_keys = (
        records[name].to_numpy()[parent_idx].astype(np.int64)
        for name in ("doc_id", "checksum")
    )
    spans, lengths = _merge_spans(
        _Places(*text_keys, offsets), (end - begin)[parent_idx]
    )
    columns = [spans.doc_id, spans.checksum, spans.offset << 32 | lengths]
    return pa.table(columns, ["doc_id", "checksum", "span"])


def _find_duplicate_ranges(
    records: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one duplicate range per context, as its duplicates all overlap at the trigger."""
    encoded = records["context"].dictionary_encode()
    context_ids = encoded.indices.to_numpy()
    doc_ids = records["doc_id"].to_numpy()
    order = np.lexsort((doc_ids, context_ids))
    first_idx = order[find_run_starts(context_ids[order])]
    contexts = Contexts.from_arrow(
        encoded.dictionary, records["lead"].to_numpy()[first_idx]
    )

    suffixes = prefix_free.sort_suffixes(contexts, depth)
    suffix_doc_ids = doc_ids[first_idx][suffixes.context]
    is_duplicate = suffix_doc_ids > reduce_over_runs(
        np.minimum, suffix_doc_ids, suffixes.runs
    )
    begin = contexts.length.copy()
    end = np.zeros(len(first_idx), np.int64)
    np.minimum.at(begin, suffixes.context[is_duplicate], suffixes.skip[is_duplicate])
    np.maximum.at(
        end, suffixes.context[is_duplicate], suffixes.skip[is_duplicate] + depth
    )

    is_later = doc_ids > doc_ids[first_idx][context_ids]
    return np.where(is_later, 0, begin[context_ids]), np.where(
        is_later, contexts.length[context_ids], end[context_ids]
    )


def _merge_spans(positions: _Places, lengths: np.ndarray) -> tuple[_Places, np.ndarray]:
    """Merge overlapping or adjacent spans within each text."""
    order = np.lexsort((positions.offset, positions.checksum, positions.doc_id))
    positions = positions.take(order)
    # Put each text's rank in the high bits so that one cumulative maximum covers all texts.
    text_rank = reduce_over_runs(
        np.minimum,
        np.arange(len(order)),
        find_run_starts(positions.doc_id, positions.checksum),
    )
    starts = positions.offset + (text_rank << 32)
    max_ends = np.maximum.accumulate(starts + lengths[order])
    first_idx = np.flatnonzero(starts > np.append(-1, max_ends)[:-1])
    return (
        positions.take(first_idx),
        np.maximum.reduceat(max_ends, first_idx) - starts[first_idx],
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the duplicate spans from all buckets and remove them from each text."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        rows = pc.list_parent_indices(batch["reports"]).to_numpy()
        checksums, packed = (
            field.to_numpy() for field in batch["reports"].flatten().flatten()
        )
        checksum_matches = (
            checksums == np.array([zlib.crc32(text) for text in texts])[rows]
        )
        positions = _Places(rows, checksums, packed >> 32).take(checksum_matches)
        spans, lengths = _merge_spans(positions, packed[checksum_matches] & 0xFFFFFFFF)

        kept_parts, cursors = [[] for _ in texts], [0] * len(texts)
        for row, start, length in np.column_stack(
            [spans.doc_id, spans.offset, lengths]
        ).tolist():
            kept_parts[row].append(texts[row][cursors[row] : start])
            cursors[row] = start + length
        deduplicated = [
            b"".join([*parts, text[cursor:]])
            for parts, text, cursor in zip(kept_parts, texts, cursors)
        ]
        bounds = np.array([spans.offset, spans.offset + lengths], np.int32)
        first_spans = np.searchsorted(spans.doc_id, np.arange(len(texts)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": runs_to_lists(
                    pa.StructArray.from_arrays(bounds, ["start", "end"]), first_spans
                ),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )
