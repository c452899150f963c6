"""Order MinHash document fingerprints, using only built-in functions and no shuffle.

See Marcais et al., "Locality-sensitive hashing for the edit distance" (Bioinformatics 2019). Each
k-mer is tagged with its occurrence number so that repeats count. Each signature entry selects the
smallest few k-mers under its own random permutation and hashes them in text order. Two entries
match only if both texts contain those k-mers equally often and in the same order.

All entries share one sort: the hash range is split into one bin per entry, and each entry ranks the
k-mers in its own bin first. If the bin has too few, the entry falls back to the remaining k-mers,
ranked by an entry-specific hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockfeed.llm.corpus import sanitized_text
from stockfeed.operators.evaluation import let

# Thai, Japanese kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPTS}]+|\S"
CHARACTER_PATTERN = r"(?s)."

# Each k-mer is packed into one integer, a 32-bit hash above its position, so arrays sort quickly.
_HASH_BITS = 32
_POSITION_BITS = 31


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``entries`` hashes, each over ``tuple_size`` k-mers.

    A k-mer is ``k`` consecutive matches of the ``symbols`` regex.
    """

    k: int = 5
    tuple_size: int = 2
    entries: int = 32
    symbols: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.entries) < 1:
            raise ValueError("k, tuple_size and entries must be at least 1")

    def signature(self, text: Column) -> Column:
        """Return the signature of a non-null text as an array of ``entries`` integers."""
        numbered_kmers = let(sort_array(self._kmers(text)), _with_occurrence_numbers)
        return let(sort_array(numbered_kmers), self._entries)

    def _kmers(self, text: Column) -> Column:
        # Pad both ends so every symbol appears in k k-mers, even in short texts.
        padding = array_repeat(lit(""), self.k - 1)
        padded = concat(
            padding, regexp_extract_all(text, lit(self.symbols), 0), padding
        )

        def build_kmers(symbols: Column) -> Column:
            def encode_kmer_at(_: Column, position: Column) -> Column:
                kmer = F.slice(symbols, position + 1, self.k)
                return _pack_kmer(xxhash64(lit(self.seed), kmer), position)

            starts = array_repeat(lit(0), size(symbols) - self.k + 1)
            return transform(starts, encode_kmer_at)

        return let(padded, build_kmers)

    def _entries(self, kmers: Column) -> Column:
        def build_entries(bins: Column) -> Column:
            indices = sequence(lit(0).cast("long"), lit(self.entries - 1))
            return transform(
                indices, lambda entry: _tuple_hash(self._least(kmers, bins, entry))
            )

        return let(transform(kmers, self._bin), build_entries)

    def _bin(self, kmer: Column) -> Column:
        return shiftright(_unpack_hash(kmer) * self.entries, _HASH_BITS)

    def _least(self, kmers: Column, bins: Column, entry: Column) -> Column:
        """Return the first ``tuple_size`` of the sorted ``kmers`` under one entry's permutation."""

        def make_sort_key(kmer: Column) -> Column:
            fallback_rank = shiftrightunsigned(xxhash64(_unpack_hash(kmer), entry), 1)
            rank = when(self._bin(kmer) == entry, -1).otherwise(fallback_rank)
            return struct(rank.alias("order"), kmer.alias("kmer"))

        def select_smallest(bin_start: Column) -> Column:
            bin_has_enough = (bin_start > 0) & (
                get(bins, bin_start + self.tuple_size - 2) == entry
            )
            reordered = F.slice(
                sort_array(transform(kmers, make_sort_key)), 1, self.tuple_size
            )
            bin_kmers = F.slice(kmers, bin_start, self.tuple_size)
            return when(bin_has_enough, bin_kmers).otherwise(reordered["kmer"])

        return let(array_position(bins, entry).cast("int"), select_smallest)


DEFAULT_HASHING = OrderMinHash()


def add_fingerprints(
    docs_df: DataFrame, hasher: OrderMinHash = DEFAULT_HASHING
) -> DataFrame:
    """Add each text's ``signature`` and its hex encoding, ``fingerprint``.

    Both depend only on the text, so identical texts match regardless of id. Texts that are null,
    empty or have no symbols share one signature. A text with fewer than ``tuple_size`` k-mers is
    hashed from the k-mers available.
    """
    signatures_df = docs_df.withColumn("signature", hasher.signature(sanitized_text()))
    hex_entries = transform(
        "signature", lambda entry: lpad(F.hex(entry), _HASH_BITS // 4, "0")
    )
    return signatures_df.withColumn("fingerprint", lower(array_join(hex_entries, "")))


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching signature entries: 1 for identical texts, lower with edits."""
    matches = zip_with(
        signature, other, lambda entry, other_entry: entry == other_entry
    )
    return size(array_remove(matches, False)) / size(signature)


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    return shiftleft(_truncate_hash(hash_value), _POSITION_BITS).bitwiseOR(position)


def _truncate_hash(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 64 - _HASH_BITS)


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, _POSITION_BITS)


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND((1 << _POSITION_BITS) - 1)


def _with_occurrence_numbers(kmers: Column) -> Column:
    """Rehash each of the sorted ``kmers`` with its occurrence number among equal k-mers."""

    def mark_run_start(kmer: Column, index: Column) -> Column:
        return when(
            ~_unpack_hash(kmer).eqNullSafe(_unpack_hash(get(kmers, index - 1))), index
        )

    def number_occurrences(run_starts: Column) -> Column:
        def number_run(start: Column, run_index: Column) -> Column:
            return sequence(
                lit(1), coalesce(get(run_starts, run_index + 1), size(kmers)) - start
            )

        return flatten(transform(run_starts, number_run))

    return zip_with(
        kmers,
        let(array_compact(transform(kmers, mark_run_start)), number_occurrences),
        lambda kmer, occurrence: _pack_kmer(
            xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        ),
    )


def _tuple_hash(kmers: Column) -> Column:
    unpacked = transform(
        kmers,
        lambda kmer: struct(_unpack_position(kmer), _unpack_hash(kmer).alias("hash")),
    )
    return _truncate_hash(xxhash64(sort_array(unpacked)["hash"]))
