"""Document fingerprints that follow edit distance: order min-hash, in SQL functions only.

A MinHash keeps which k-mers a text has, not their order. Order min-hash keeps some of the
order too: it numbers repeated k-mers by occurrence, selects those with the smallest hashes,
and hashes them in the order in which they stand in the text. Here the hash range is cut
into equal bins and every bin selects its two smallest, so one pass gives all values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a 64-bit value that hold a k-mer's place in its text; the others hold its hash.
PLACE_BITS = 31
BIN_BITS = 6

_PLACE = (1 << PLACE_BITS) - 1


def _hash(value: Column) -> Column:
    return F.shiftright(value, PLACE_BITS)


def _with_place(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long"))


def _starts(sorted_values: Column, same: int) -> Column:
    """The places at which the bits above ``same`` differ from those of the value before."""
    places = F.sequence(F.lit(0), F.size(sorted_values) - 1)
    return F.filter(places, lambda i: (i == 0) | (F.shiftright(F.get(sorted_values, i), same) != F.shiftright(F.get(sorted_values, i - 1), same)))


def with_fingerprint(texts: DataFrame, text: str, into: str, k: int = 2) -> DataFrame:
    """Add ``into``, the order min-hash of the column ``text``, as an array of up to 64 integers.

    A k-mer is ``k`` words in a row (the last ones are shorter). Null counts as empty, and
    equal texts have equal fingerprints. An integer holds its bin and what the bin selected.
    """
    hashes, sorted_, runs, chosen, bins = (f"__{into}_{name}" for name in ("hashes", "sorted", "runs", "chosen", "bins"))
    split = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")
    # each step reads the one before more than once, so that Spark computes it only once
    steps = texts.withColumn(hashes, F.transform(split, lambda word: F.xxhash64(word)))
    kmer = lambda i: F.xxhash64(*(F.get(F.col(hashes), i + j) for j in range(k)))
    steps = steps.withColumn(sorted_, F.sort_array(F.transform(F.col(hashes), lambda _, i: _with_place(kmer(i), i)))).drop(hashes)
    steps = steps.withColumn(runs, _starts(F.col(sorted_), PLACE_BITS))

    def numbered(start: Column, run: Column) -> Column:
        end = F.coalesce(F.get(F.col(runs), run + 1), F.size(sorted_))
        same = F.slice(F.col(sorted_), start + 1, end - start)
        return F.transform(same, lambda value, occurrence: _with_place(F.xxhash64(_hash(value), occurrence), value.bitwiseAND(F.lit(_PLACE))))

    steps = steps.withColumn(chosen, F.sort_array(F.flatten(F.transform(F.col(runs), numbered)))).drop(runs, sorted_)
    steps = steps.withColumn(bins, _starts(F.col(chosen), 64 - BIN_BITS))

    def value(start: Column) -> Column:
        first, second = F.get(F.col(chosen), start), F.get(F.col(chosen), start + 1)
        bin_ = F.shiftright(first, 64 - BIN_BITS)
        pair = F.shiftright(second, 64 - BIN_BITS) == bin_
        ordered = F.when(~F.coalesce(pair, F.lit(False)), F.xxhash64(_hash(first)))
        ordered = ordered.when(first.bitwiseAND(F.lit(_PLACE)) < second.bitwiseAND(F.lit(_PLACE)), F.xxhash64(_hash(first), _hash(second)))
        ordered = ordered.otherwise(F.xxhash64(_hash(second), _hash(first)))
        return F.shiftleft(bin_, 32 - BIN_BITS).bitwiseOR(F.shiftrightunsigned(ordered, 32 + BIN_BITS)).cast("int")

    return steps.withColumn(into, F.transform(F.col(bins), value)).drop(chosen, bins)


def likeness(a: str, b: str) -> Column:
    """How alike two texts are, from 0 to 1, as far as their fingerprints tell.

    A bin selects two k-mers, so the share of bins in which both texts selected the same is
    about the square of the share of k-mers that they have in common and in order; the
    likeness is its square root.
    """
    bins = lambda name: F.transform(F.col(name), lambda x: F.shiftright(x, 32 - BIN_BITS))
    return F.sqrt(F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b))))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as a string, eight hex digits for each integer."""
    return F.array_join(F.transform(F.col(fingerprint), lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")
