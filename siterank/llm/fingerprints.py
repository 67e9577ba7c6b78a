"""Order MinHash fingerprints, as plain column expressions.

After Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). The k-mers of a
text are numbered by occurrence, so that repeats count. For each of several random orders, the
first few numbered k-mers are taken, put back into the order of the text and hashed as one tuple.
Two texts agree on a tuple only if they share these k-mers and have them in the same order, so
moved passages lower the likeness, which plain MinHash cannot see.

The random orders are rotations of one hash: each begins at another point of the circle of hash
values. Every one of them is uniform, and all are read off one sorted array.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import constant_array
from siterank.llm.words import WORD_PATTERN

# An entry holds a hash in its upper half and a position in its lower, so that it sorts as a number.
_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """The shape of a fingerprint. Only fingerprints of the same shape can be compared.

    Attributes:
        k: The number of tokens in a k-mer. A shorter text, even an empty one, is a single k-mer.
        tuple_size: The number of k-mers in a tuple. A text with fewer uses them repeatedly.
        tuples: The number of tuples in a fingerprint.
        token: A regular expression for a token. ``(?s).`` gives k-mers of characters.
        seed: Chooses the random orders.
    """

    k: int = 2
    tuple_size: int = 2
    tuples: int = 64
    token: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k, tuple_size and tuples must each be at least 1")

    def of(self, text: Column | str) -> Column:
        """The fingerprint of a whole text, an array of integers. A null text counts as empty."""
        tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(self.token), 0)
        return _bind_once(_bind_once(tokens, self._kmers), self._signature)

    def _kmers(self, tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(tokens, start + i) for i in range(self.k))
            ),
        )

    def _signature(self, kmers: Column) -> Column:
        by_kmer = F.sort_array(F.transform(kmers, _pack_entry))
        return _bind_once(
            _bind_once(by_kmer, self._ranked),
            lambda ranked: self._tuples(kmers, ranked),
        )

    def _ranked(self, by_kmer: Column) -> Column:
        """The entries in the order of the hash of their k-mer and occurrence number."""

        def numbered(entry: Column, index: Column) -> Column:
            kmer = entry.bitwiseAND(~_POSITION_MASK)
            repeats = F.get(by_kmer, index - 1) >= kmer
            occurrence = F.when(repeats, index - count_below(by_kmer, kmer)).otherwise(
                0
            )
            return _pack_entry(
                F.xxhash64(kmer, occurrence, F.lit(self.seed)), _unpack_position(entry)
            )

        return F.sort_array(F.transform(by_kmer, numbered))

    def _tuples(self, kmers: Column, ranked: Column) -> Column:
        origins = [(turn << 64) // self.tuples - 2**63 for turn in range(self.tuples)]
        firsts = F.transform(
            constant_array(origins, "long"), lambda at: count_below(ranked, at)
        )

        def described(entry: Column) -> Column:
            numbered = kmers[_unpack_position(entry)].bitwiseXOR(
                F.shiftright(entry, 32)
            )
            return F.struct(
                _unpack_position(entry).alias("position"), numbered.alias("numbered")
            )

        def hashed(first: Column) -> Column:
            least = [
                ranked[(first + i) % F.size(ranked)] for i in range(self.tuple_size)
            ]
            placed = F.transform(F.array(*least), described)
            return F.hash(F.sort_array(placed)["numbered"])

        return F.transform(firsts, hashed)


def fingerprint(docs: DataFrame, shape: OrderMinHash = OrderMinHash()) -> DataFrame:
    """Add or replace the ``fingerprint`` of each ``text``; equal texts get equal ones."""
    return docs.withColumn("fingerprint", shape.of("text"))


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """The share of tuples on which two fingerprints agree; null if either is null."""
    agreeing = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.array_size(agreeing) / F.array_size(one)


def count_below(ascending: Column, value: Column) -> Column:
    """How many elements of a sorted array are smaller than ``value``, by binary search."""

    def narrowed(count: Column, bit: Column) -> Column:
        more = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ascending, more - 1) < value, more).otherwise(count)

    bits = F.sequence(F.log2(F.size(ascending) + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(bits, F.lit(0), narrowed)


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value to a variable. Written inside a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), use)[0]


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)
