"""Finding benchmark passages in training documents with suffix arrays.

A task sorts the word positions of its documents by the words that follow them: a suffix
array over a shard of the corpus. Every window of every benchmark item is then found by
binary search, and windows found side by side join into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.texts import LETTERS_AND_DIGITS, slices, words

#: Text bytes of the benchmark that are searched for at once; more are searched in blocks.
BLOCK_BYTES = 16 << 20

MATCHES = "array<struct<at: long, words: long, item_id: string, item_at: long>>"


class Windows(NamedTuple):
    """All different windows of a block of items: where they occur, and how they begin."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place here plus 1
    width: int
    columns: np.ndarray  # the windows' word numbers, packed; one row per column
    upper: np.ndarray  # the same with the largest numbers after the end of a short window
    length: np.ndarray
    uses: np.ndarray  # rows (item, place in the item), grouped by window
    first_use: np.ndarray
    openings: np.ndarray  # sorted: the windows' first two words, or the first and 0
    items: list[str]


def _packed(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Rows of word numbers as a few integers that order like the rows."""
    each = 62 // bits
    columns = []
    for at in range(0, numbers.shape[1], each):
        column = np.zeros(len(numbers), np.int64)
        for k in range(at, at + each):
            column = column << bits | (numbers[:, k] if k < numbers.shape[1] else 0)
        columns.append(column)
    return np.array(columns, np.int64)


def _around(numbers: np.ndarray, at: np.ndarray, until: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` numbers from each place on; 0 after the end of its text."""
    place = at[:, None] + np.arange(width)
    return np.where(place < until[:, None], numbers[np.minimum(place, max(len(numbers) - 1, 0))], 0) if len(at) else np.zeros((0, width), np.int64)


def windows_of(items: list[tuple[str, str]], width: int) -> Windows:
    found = words(pa.array([text for _, text in items], pa.string()), LETTERS_AND_DIGITS, lower=True)
    vocabulary, numbers = np.unique(found.hashes(), return_inverse=True)
    numbers = numbers.astype(np.int64) + 1
    item = found.document_of_word()
    until = found.first[item + 1]
    at = np.arange(len(numbers))
    opens = (at + width <= until) | (at == found.first[item])
    at, until, item = at[opens], until[opens], item[opens]
    rows = _around(numbers, at, until, width)
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    which = which.ravel()
    order = np.argsort(which, kind="stable")
    bits = (len(vocabulary) + 1).bit_length()
    uses = np.stack([item, at - found.first[item]], 1)[order]
    return Windows(
        vocabulary, width, _packed(rows, bits), _packed(np.where(rows > 0, rows, (1 << bits) - 1), bits), (rows > 0).sum(1),
        uses, np.searchsorted(which[order], np.arange(len(rows) + 1)),
        np.unique(rows[:, 0] << 31 | (rows[:, 1] if width > 1 else 0)), [name for name, _ in items],
    )


def _bound(array: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Where each wanted column would go in the sorted columns of ``array``, before or after equal ones."""
    low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], array.shape[1])
    for _ in range(array.shape[1].bit_length()):
        open_, middle = low < high, np.minimum((low + high) // 2, array.shape[1] - 1)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for have, want in zip(array, wanted):
            have = have[middle]
            less |= equal & (have < want)
            equal &= have == want
        right = less | equal if after else less
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def longest_matches(texts: pa.Array, sought: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Word counts of texts, and rows (text, place, words, item, place in the item) of the longest matches."""
    found = words(texts, LETTERS_AND_DIGITS, lower=True)
    counts, none = np.diff(found.first), np.zeros((0, 5), np.int64)
    if not len(found.starts) or not len(sought.vocabulary):
        return counts, none
    names = found.hashes()
    numbers = np.minimum(np.searchsorted(sought.vocabulary, names), len(sought.vocabulary) - 1)
    numbers = np.where(sought.vocabulary[numbers] == names, numbers + 1, 0)
    text = found.document_of_word()
    until = found.first[text + 1]
    # only suffixes that begin with a window's first two words can begin with the window
    second = np.where(np.arange(1, len(numbers) + 1) < until, np.append(numbers[1:], 0), 0)
    at = np.flatnonzero(numbers)
    at = at[np.isin(numbers[at] << 31 | second[at], sought.openings) | np.isin(numbers[at] << 31, sought.openings)]
    suffixes = _packed(_around(numbers, at, until[at], sought.width), (len(sought.vocabulary) + 1).bit_length())
    order = np.lexsort(suffixes[::-1])
    suffixes, at = suffixes[:, order], at[order]
    if not len(at):
        return counts, none
    low, high = _bound(suffixes, sought.columns, False), _bound(suffixes, sought.upper, True)
    window = np.repeat(np.arange(len(low)), high - low)
    place = at[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[window]]
    uses = np.diff(sought.first_use)[window]
    use = sought.uses[np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses) + np.repeat(sought.first_use[window], uses)]
    window, place = np.repeat(window, uses), np.repeat(place, uses)
    if not len(window):
        return counts, none
    # windows side by side, in the text and in the item, are one match
    order = np.lexsort((place, place - use[:, 1], use[:, 0], text[place]))
    window, place, use = window[order], place[order], use[order]
    new = np.ones(len(place), bool)
    new[1:] = (text[place[1:]] != text[place[:-1]]) | (use[1:, 0] != use[:-1, 0]) | (place[1:] != place[:-1] + 1) | (use[1:, 1] != use[:-1, 1] + 1)
    start = np.flatnonzero(new)
    last = np.append(start[1:], len(new)) - 1
    long = place[last] + sought.length[window[last]] - place[start]
    return counts, np.stack([text[place[start]], place[start] - found.first[text[place[start]]], long, use[start, 0], use[start, 1]], 1)


def _match_batches(batches: Iterator[pa.RecordBatch], sought, carry: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    windows = sought.value
    names = pa.array(windows.items, pa.string())
    for part in slices(batches):
        counts, rows = longest_matches(part.column(1), windows)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        ends = np.searchsorted(rows[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
        fields = [pa.array(rows[:, 1]), pa.array(rows[:, 2]), names.take(pa.array(rows[:, 3])), pa.array(rows[:, 4])]
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["at", "words", "item_id", "item_at"]))
        if "matches" in part.schema.names:  # those of earlier blocks
            before = part.column(part.schema.get_field_index("matches")).to_pylist()
            lists = pa.array([a + b for a, b in zip(before, lists.to_pylist())], lists.type)
        kept = [part.column(part.schema.get_field_index(name)) for name in carry]
        yield pa.RecordBatch.from_arrays([part.column(0), *kept, pa.array(counts.astype(np.int64)), lists], ["doc_id", *carry, "n_words", "matches"])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, width: int = 10, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``matches`` and ``n_hit`` of every document, and its columns ``carry``.

    Words are runs of digits, letters and all that is not ASCII, with A-Z as a-z. A match is
    the longest passage around a window of ``width`` item words that stands in the document;
    an item with fewer words is one window, one without words (or null) is none. ``at`` and
    ``item_at`` count words from 0, ``n_hit`` the document's words inside any match.
    Items without an id go by an empty one.

    ``benchmark`` (item_id, text) is sent to all tasks in blocks of about ``BLOCK_BYTES``;
    each block passes over the documents where they are, and nothing is shuffled.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").dropna(subset=["text"]).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    others = tuple(name for name in carry if name != "text")
    rows = documents.select("doc_id", "text", *others)
    kinds = {name: rows.schema[name].dataType.simpleString() for name in rows.columns}
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sought = spark.sparkContext.broadcast(windows_of([tuple(row) for row in own], width))
        kept = carry if block == blocks - 1 else ("text", *others)
        own_kinds = "".join(f"{name} {kinds[name]}, " for name in ("doc_id", *kept))
        rows = rows.mapInArrow(partial(_match_batches, sought=sought, carry=kept), f"{own_kinds}n_words long, matches {MATCHES}")
    covered = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda so_far, match: F.struct(
            F.greatest(so_far["end"], match["at"] + match["words"]).alias("end"),
            (so_far["hit"] + F.greatest(F.lit(0).cast("long"), match["at"] + match["words"] - F.greatest(so_far["end"], match["at"]))).alias("hit"),
        ),
        lambda so_far: so_far["hit"],
    )
    return rows.withColumn("n_hit", covered)
