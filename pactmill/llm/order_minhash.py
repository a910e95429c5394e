"""Order MinHash: signatures that agree less the more a text is edited (Marçais et al., 2019).

Plain MinHash sees a text as a set, so it misses repeated and reordered passages. Here each k-mer
is numbered by its occurrence, which makes repeats count. Each sketch takes the smallest numbered
k-mers under its own permutation, puts them back in text order and hashes that tuple.

The permutations are rotations of one hash ring. Each is uniformly random, so the estimate is
unbiased, but one sort of the text serves them all. Everything is a built-in expression on one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.llm.expressions import count_below, let

# What a k-mer is made of. East Asian scripts use no spaces, so each character counts as a word.
WORD_PATTERN = r"[^\s\x{2E80}-\x{D7FF}]+|\S"
CHARACTER_PATTERN = r"(?s)."


def order_minhash(
    text: Column | str,
    kmer_length: int = 5,
    tuple_length: int = 2,
    sketches: int = 64,
    symbols: str = WORD_PATTERN,
) -> Column:
    """The signature of a whole text, as an array of one integer per sketch.

    The text is padded at both ends, so that every symbol lies in ``kmer_length`` k-mers and short
    texts have some. Null, empty and other texts without symbols share one signature. K-mers whose
    hashes tie are taken in text order.
    """
    if min(kmer_length, tuple_length, sketches) < 1:
        raise ValueError("kmer_length, tuple_length and sketches must be positive")
    padding = F.array_repeat(F.lit(""), kmer_length - 1)
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(symbols), 0)
    kmers = let(
        F.concat(padding, found, padding),
        lambda padded: _hash_kmers(padded, kmer_length),
    )
    numbered = let(F.sort_array(kmers), _rehash_with_occurrence)
    origins = F.lit(
        [(sketch << 64) // sketches - (1 << 63) for sketch in range(sketches)]
    )
    return let(
        F.sort_array(numbered),
        lambda ring: F.transform(
            origins, lambda origin: _compute_sketch(ring, origin, tuple_length)
        ),
    )


def fingerprint_documents(documents: DataFrame, **parameters: int | str) -> DataFrame:
    """``doc_id`` and the ``signature`` of every row, repeated rows and null ids included."""
    return documents.select(
        "doc_id", order_minhash("text", **parameters).alias("signature")
    )


def signature_similarity(one: Column | str, other: Column | str) -> Column:
    """The share of sketches in which two signatures agree, from 0 to 1."""
    agreeing = F.filter(
        F.zip_with(one, other, lambda a, b: a == b), lambda agrees: agrees
    )
    return F.size(agreeing) / F.size(one)


def signature_to_hex(signature: Column | str) -> Column:
    """A signature as eight lower-case hex digits per sketch."""
    digits = F.transform(
        signature, lambda sketch: F.lpad(F.hex(_low_half(sketch)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _hash_kmers(symbols: Column, length: int) -> Column:
    """The hash and position of every k-mer, paired in one long so that sorting is cheap."""
    positions = F.sequence(F.lit(1), F.greatest(F.size(symbols) - length + 1, F.lit(1)))
    return F.transform(
        positions, lambda at: _pack_pair(F.xxhash64(F.slice(symbols, at, length)), at)
    )


def _rehash_with_occurrence(kmers: Column) -> Column:
    """Hash each of the sorted k-mers again, together with its number among its equals."""

    def differs_from_previous(at: Column) -> Column:
        return ~_high_half(F.get(kmers, at - 1)).eqNullSafe(
            _high_half(F.get(kmers, at))
        )

    def count_up(edges: Column) -> Column:
        runs = F.sequence(F.lit(1), F.size(edges) - 1)
        return F.transform(
            runs, lambda run: F.sequence(F.lit(1), edges[run] - edges[run - 1])
        )

    run_edges = F.filter(F.sequence(F.lit(0), F.size(kmers)), differs_from_previous)
    return F.zip_with(
        kmers,
        F.flatten(let(run_edges, count_up)),
        lambda kmer, number: _pack_pair(
            F.xxhash64(_high_half(kmer), number), _low_half(kmer)
        ),
    )


def _compute_sketch(ring: Column, origin: Column, tuple_length: int) -> Column:
    """Hash, in text order, the first k-mers that follow ``origin`` on the ring."""
    taken = F.least(F.size(ring), F.lit(tuple_length))
    places = let(
        count_below(ring, origin), lambda first: F.sequence(first, first + taken - 1)
    )
    smallest = F.transform(places, lambda place: ring[place % F.size(ring)])
    by_position = F.transform(
        smallest, lambda kmer: _pack_pair(_low_half(kmer), _high_half(kmer))
    )
    return F.hash(F.transform(F.sort_array(by_position), _low_half))


def _pack_pair(high: Column, low: Column) -> Column:
    return F.shiftleft(high, 32).bitwiseOR(low)


def _high_half(pair: Column) -> Column:
    return F.shiftrightunsigned(pair, 32)


def _low_half(pair: Column) -> Column:
    return pair.bitwiseAND(0xFFFFFFFF)
