"""Lexical search: BM25, term-frequency cosine similarity, and hybrid BM25 and vector search.

Common words make nearly every chunk a candidate for every question. Candidates are therefore
scored and pruned map-side, and never shuffled as question-chunk pairs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.functions.matrices import (
    expand_ranges,
    lookup_indices,
    to_lists,
    to_numpy,
)
from pactmill.functions.words import WordCounts, count_words
from pactmill.operators.vector_search import MAX_RESULTS, nearest_chunks, result_count
from pactmill.scale.blocks import collect_if_small
from pactmill.scale.joins import null_safe_join
from pactmill.scale.ordering import top_n_per_group
from pactmill.scale.ranking import Ranking, Scorer, rank_all

# BM25 (Robertson and Zaragoza, 2009): term frequency saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

# Reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009): list depth and rank offset.
FUSION_DEPTH = 50
FUSION_OFFSET = 60

# Number of words that count as one row towards the broadcast threshold.
_WORDS_PER_ROW = 16


def word_frequencies(df: DataFrame, text_col: str, query_words: DataFrame) -> DataFrame:
    """Compute the document frequency (``texts``) and total ``occurrences`` of each query word.

    The row with a null ``word`` holds the totals over all texts with at least one word. If
    ``query_words`` is too large to broadcast, all words are counted.
    """
    word_filter = collect_if_small(
        query_words, _WORDS_PER_ROW * settings.BROADCAST_ROWS.value_for(df)
    )

    def count_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in _batch_frequencies(batches):
            yield (
                counts
                if word_filter is None
                else counts.filter(pc.is_in(counts["word"], word_filter["word"]))
            )

    per_batch = df.select(text_col).mapInArrow(
        count_frequencies, "word string, texts bigint, occurrences bigint"
    )
    return per_batch.groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("occurrences").alias("occurrences")
    )


def rank_by_keywords(
    index: DataFrame,
    questions: DataFrame,
    payload: tuple[str, ...] = (),
    k: int | None = None,
    chunk_key: tuple[str, ...] = ("chunk_id",),
) -> DataFrame:
    """Return each question's top chunks by BM25 ``score``. Chunks do not need an embedding.

    One scan computes document frequencies and a second scores the chunks. ``k`` overrides
    each question's requested result count; ``chunk_key`` breaks ties.
    """
    result_limit = result_count() if k is None else F.lit(k).alias("k")
    words = F.arrow_udf(_distinct_words, "array<string>")("query_text")
    # Append a null word to fetch the corpus totals in the same join.
    query_words = questions.select(
        "question_id",
        result_limit,
        F.explode(F.array_append(words, None)).alias("word"),
    )
    frequencies = word_frequencies(index, "chunk_text", query_words.select("word"))
    matched_words = null_safe_join(query_words, frequencies, ["word"], "inner")
    query_stats = matched_words.groupBy("question_id", "k").agg(
        F.expr(
            "sort_array(collect_list((word, texts)) FILTER (WHERE word IS NOT NULL)) AS terms"
        ),
        F.expr("max(texts) FILTER (WHERE word IS NULL) AS corpus_size"),
        F.expr(
            "max(try_divide(occurrences, texts)) FILTER (WHERE word IS NULL) AS mean_length"
        ),
    )
    results = rank_all(
        index.select(*dict.fromkeys([*chunk_key, "chunk_text", *payload])),
        query_stats.where("size(terms) > 0"),
        Ranking(_bm25_scorer, k or MAX_RESULTS, ("question_id",), chunk_key, payload),
    )
    return results.selectExpr(
        "question_id", "rank AS source_no", *chunk_key, *payload, "abs(cost) AS score"
    )


def rank_by_word_counts(
    chunks: DataFrame, questions: DataFrame, chunk_key: tuple[str, ...]
) -> DataFrame:
    """Return each question's nearest chunks by cosine distance between term-frequency vectors.

    Only chunks that share a word with the question are ranked. ``chunk_key`` identifies a chunk
    and breaks ties. All columns of ``chunks`` are returned.
    """
    payload = tuple(name for name in chunks.columns if name not in chunk_key)
    results = rank_all(
        chunks,
        questions.select("question_id", "query_text", result_count()),
        Ranking(_word_cosine_scorer, MAX_RESULTS, ("question_id",), chunk_key, payload),
    )
    return results.selectExpr(
        "question_id", "rank AS source_no", *chunks.columns, "cost AS distance"
    )


def fuse_rankings(index: DataFrame, questions: DataFrame) -> DataFrame:
    """Combine the vector and keyword rankings using reciprocal rank fusion."""
    payload = ("document_name", "page_id")
    chunk_cols = ("chunk_id", *payload)
    vector_hits = nearest_chunks(index, questions, payload, FUSION_DEPTH)
    keyword_hits = rank_by_keywords(index, questions, payload, FUSION_DEPTH)
    candidates = vector_hits.selectExpr(
        "question_id", *chunk_cols, "source_no", "true AS by_vector"
    ).union(keyword_hits.selectExpr("question_id", *chunk_cols, "source_no", "false"))
    fused = candidates.groupBy("question_id", *chunk_cols).agg(
        F.expr("max(source_no) FILTER (WHERE by_vector) AS vector_rank"),
        F.expr("max(source_no) FILTER (WHERE NOT by_vector) AS keyword_rank"),
        F.expr(f"round(sum(1 / ({FUSION_OFFSET} + source_no)), 9) AS score"),
    )
    top_hits = top_n_per_group(
        fused, ["question_id"], [F.desc("score"), "chunk_id"], MAX_RESULTS, "source_no"
    )
    return (
        top_hits.join(questions.select("question_id", result_count()), "question_id")
        .where("source_no <= k")
        .select(
            "question_id",
            "source_no",
            *chunk_cols,
            "vector_rank",
            "keyword_rank",
            "score",
        )
    )


def _batch_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = count_words(batch.column(0))
        doc_freqs = np.bincount(counts.word)
        occurrences = np.bincount(counts.word, counts.count).astype(np.int64)
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([counts.vocabulary, pa.nulls(1, pa.string())]),
                "texts": np.append(
                    doc_freqs, np.count_nonzero(np.bincount(counts.text))
                ),
                "occurrences": np.append(occurrences, occurrences.sum()),
            }
        )


def _distinct_words(texts: pa.Array) -> pa.Array:
    counts = count_words(texts)
    sizes = np.bincount(counts.text, minlength=counts.texts)
    return to_lists(counts.vocabulary.take(counts.word), sizes)


def _bm25_scorer(chunks: pa.RecordBatch) -> Scorer:
    counts = count_words(chunks["chunk_text"])
    doc_lengths = counts.per_text(counts.count)[counts.text]
    multiply = _build_inverted_index(counts)

    def score(questions: pa.RecordBatch) -> np.ndarray:
        corpus_size = questions["corpus_size"][0].as_py()
        mean_length = questions["mean_length"][0].as_py()
        words, doc_freqs = questions["terms"].flatten().flatten()
        doc_freqs = to_numpy(doc_freqs)
        idf = np.log(1 + (corpus_size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        query_indices = np.repeat(
            np.arange(len(questions)), questions["terms"].value_lengths()
        )
        query_terms = WordCounts(
            len(questions), words, query_indices, np.arange(len(words)), idf
        )

        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * doc_lengths / mean_length)
        scores = multiply(
            query_terms, (BM25_K1 + 1) * counts.count / (counts.count + length_norm)
        )
        return np.where(scores > 0, -scores, np.inf)

    return score


def _word_cosine_scorer(chunks: pa.RecordBatch) -> Scorer:
    counts = count_words(chunks["chunk_text"])
    chunk_norms = _vector_lengths(counts)
    multiply = _build_inverted_index(counts)

    def score(questions: pa.RecordBatch) -> np.ndarray:
        query_terms = count_words(questions["query_text"])
        similarities = multiply(query_terms, counts.count)
        similarities /= np.outer(_vector_lengths(query_terms), chunk_norms)
        return np.where(similarities > 0, 1 - similarities, np.inf)

    return score


def _vector_lengths(counts: WordCounts) -> np.ndarray:
    """Return the L2 norm of each text's term-frequency vector, or 1 for a text with no words."""
    return np.maximum(np.sqrt(counts.per_text(counts.count**2)), 1)


def _build_inverted_index(
    chunks: WordCounts,
) -> Callable[[WordCounts, np.ndarray], np.ndarray]:
    """Build a batch's inverted index and return a function for its sparse product with queries.

    The returned function takes the query terms and one value for each entry of ``chunks``.
    """
    sort_order = np.argsort(chunks.word)
    # The extra slot at the end is an empty posting list for out-of-vocabulary words.
    sizes = np.bincount(chunks.word, minlength=len(chunks.vocabulary) + 1)
    offsets = np.cumsum(sizes) - sizes
    chunk_indices = chunks.text[sort_order]

    def multiply(query_terms: WordCounts, values: np.ndarray) -> np.ndarray:
        values = values[sort_order]
        word_ids = lookup_indices(query_terms.vocabulary, chunks.vocabulary)[
            query_terms.word
        ]
        bounds = np.searchsorted(query_terms.text, np.arange(query_terms.texts + 1))
        product = np.empty((query_terms.texts, chunks.texts))
        for query_idx, term_slice in enumerate(map(slice, bounds, bounds[1:])):
            postings = expand_ranges(
                offsets[word_ids[term_slice]], sizes[word_ids[term_slice]]
            )
            weights = values[postings] * np.repeat(
                query_terms.count[term_slice], sizes[word_ids[term_slice]]
            )
            product[query_idx] = np.bincount(
                chunk_indices[postings], weights, minlength=chunks.texts
            )
        return product

    return multiply
