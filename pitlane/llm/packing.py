"""Packing documents into as few training sequences as possible.

Which lengths share a sequence depends only on how many pieces of each length there are,
and a length is at most the sequence length. So the instance is a histogram of bounded
size: it is packed once, whatever the corpus, and every piece then finds its place by its
length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.numbering import numbered
from pitlane.llm.texts import Words, slices, words
from pitlane.session import work_dir

#: A kind of sequence: how many there are, and its pieces as (length, pieces of that length).
Pattern = tuple[int, list[tuple[int, int]]]

#: Bytes that belong to words here: all but spaces and line ends.
_IN_WORDS = np.ones(256, bool)
_IN_WORDS[[0x20, 0x0A]] = False

#: Letters, and punctuation that tokenizers part from a letter before it.
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x61, 0x7B)]] = True
_MARK[[*b',.;:!?)"']] = True

#: Token ids kept for words of earlier texts, four bytes each.
_REMEMBERED = 1 << 21


def _units(texts: pa.Array) -> Words:
    """Words with A-Z as a-z, cut between a letter and a punctuation mark, so that few different ones remain."""
    found = words(texts, _IN_WORDS, lower=True)
    cuts = np.flatnonzero(_LETTER[found.data[:-1]] & _MARK[found.data[1:]]) + 1
    cuts = cuts[~np.isin(cuts, found.texts)]
    starts, ends = (np.sort(np.concatenate([side, cuts]), kind="stable") for side in (found.starts, found.ends))
    return Words(found.data, found.inside, found.texts, starts, ends, np.searchsorted(starts, found.texts))


class _Encoded:
    """The token ids of words: those of word ``i`` of ``names`` (sorted hashes) are ``ids[first[i]:first[i] + count[i]]``.

    New words are encoded a hundred at a time, which costs less than a call for each.
    Those made of letters are parted by a punctuation mark, others by a special token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [(token.content, number) for number, token in self.tokenizer.get_added_tokens_decoder().items() if token.special]
        self.mark, self.mark_id = special[-1] if special else (None, None)
        self.comma = self._encode(",").tolist()
        self.forget()

    def forget(self) -> None:
        self.names, self.first, self.count, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4")

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_all(self, words: list[str]) -> list[np.ndarray]:
        out: list[np.ndarray] = [np.empty(0, "<u4")] * len(words)
        short = [i for i, word in enumerate(words) if len(word) < 64]
        letters = [i for i in short if len(self.comma) == 1 and words[i].isalpha()]
        others = [i for i in set(short).difference(letters) if self.mark and self.mark not in words[i]]
        for i in set(range(len(words))).difference(letters, others):
            out[i] = self._encode(words[i])
        for chosen, mark, mark_id in ((letters, ",", self.comma[0]), (others, self.mark, self.mark_id)):
            for at in range(0, len(chosen), 100):
                block = chosen[at : at + 100]
                ids = self._encode(mark.join([words[i] for i in block]))
                begin = 0
                for i, end in zip(block, [*np.flatnonzero(ids == mark_id).tolist(), len(ids)], strict=True):
                    out[i] = ids[begin:end]
                    begin = end + 1
        return out

    def learn(self, found: Words, names: np.ndarray) -> np.ndarray:
        """The place of each word of ``found`` in ``self.names``, after encoding the new ones."""
        if len(self.ids) > _REMEMBERED:
            self.forget()
        different, at, which = np.unique(names, return_index=True, return_inverse=True)
        new = ~np.isin(different, self.names, assume_unique=True)
        if new.any():
            spans = zip(found.starts[at[new]].tolist(), found.ends[at[new]].tolist())
            ids = self._encode_all([found.data[a:b].tobytes().decode() for a, b in spans])
            count = np.array([len(own) for own in ids])
            first = np.cumsum(count) - count + len(self.ids)
            order = np.argsort(every := np.concatenate([self.names, different[new]]))
            self.names = every[order]
            self.first, self.count = np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]
            self.ids = np.concatenate([self.ids, *ids])
        return np.searchsorted(self.names, different)[which]


_encoded = lru_cache(maxsize=1)(_Encoded)  # for all tasks of a Python worker


def _piece_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoded = _encoded(tokenizer)
    for part in slices(batches, limit=1 << 20):
        found = _units(part.column(1))
        word = encoded.learn(found, found.hashes())
        # every text's ids one after the other, each followed by end_id
        count = encoded.count[word]
        until = np.cumsum(count) + found.document_of_word()
        ends = np.concatenate([[0], np.cumsum(count)])[found.first[1:]] + np.arange(part.num_rows)
        ids = np.full(int(count.sum()) + part.num_rows, end_id, "<u4")
        inside = np.ones(len(ids), bool)
        inside[ends] = False
        source = np.repeat(encoded.first[word] - (until - count), count)
        ids[inside] = encoded.ids[source + np.flatnonzero(inside)]
        length = np.diff(ends, prepend=-1)
        pieces = -(-length // capacity)
        row = np.repeat(np.arange(part.num_rows), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        begin = (ends - length + 1)[row] + start
        own = np.minimum(length[row] - start, capacity)
        raw = memoryview(ids).cast("B")
        sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), own.tolist())]
        columns = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(own), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The token ids of every document, then ``end_id``, cut where they exceed ``capacity``.

    ``tokenizer`` is a tokenizer file that folds case and whose pre-tokenizer parts words at
    white space and letters from punctuation marks after them. Null
    texts count as empty and give one piece that holds only ``end_id``.
    """
    rows = documents.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(partial(_piece_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id), schema)


class _Lengths:
    """A multiset of lengths that can be asked for its largest member up to a bound."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n}
        self.order = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.order.pop(bisect_left(self.order, length))

    def largest(self, bound: int, without: int = 0) -> int:
        """The largest length up to ``bound``, leaving out one piece of length ``without``; 0 if none."""
        at = bisect_right(self.order, bound) - 1
        if at >= 0 and self.order[at] == without and self.counts[without] == 1:
            at -= 1
        return self.order[at] if at >= 0 else 0

    def smallest_sum(self, pieces: int, without: int) -> int:
        """The least total of so many pieces, leaving out one of length ``without``."""
        total = 0
        for length in self.order:
            n = min(pieces, self.counts[length] - (length == without))
            total, pieces = total + n * length, pieces - n
            if not pieces:
                return total
        return 1 << 60


def _dominating(free: _Lengths, length: int, capacity: int) -> list[int] | None:
    """Companions of a piece that some best packing gives it, or None if that isn't sure.

    A set dominates another one if its pieces can take the place of the other's, each for
    one or more that are no longer in total. The set found here dominates every set that
    holds the piece.
    """
    room = capacity - length
    first = free.largest(room, length)
    if not first:
        return []
    if first == room or free.smallest_sum(2, length) > room:
        return [first]
    if free.smallest_sum(3, length) <= room:
        return None
    free.take(length, 1)
    free.take(first, 1)
    second = free.largest(room - first)
    for taken in (first, length):
        if taken not in free.counts:
            insort(free.order, taken)
        free.counts[taken] = free.counts.get(taken, 0) + 1
    # any other pair must not hold a shorter piece longer than the second, unless the first replaces both
    for short in reversed(free.order[: bisect_right(free.order, room // 2)]):
        if short <= second:
            break
        long = free.largest(room - short, length)
        if long >= short and long + short > first and (long > short or free.counts[short] - (short == length) > 1):
            return None
    return [first, second] if second else [first]


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack so many pieces of each length into sequences, as few as it can.

    First Martello and Toth's reduction: from the longest piece down, a set of at most
    three pieces that dominates all others with that piece is fixed, at once for as many
    equal pieces as there are. The rest is packed best fit, longest first: a piece goes to
    the fullest sequence that has room.
    """
    free, patterns = _Lengths(counts), []
    for length in sorted(counts, reverse=True):
        while length in free.counts:
            chosen = _dominating(free, length, capacity)
            if chosen is None:
                break
            members = {x: [length, *chosen].count(x) for x in (length, *chosen)}
            n = min(free.counts[x] // m for x, m in members.items())
            for x, m in members.items():
                free.take(x, n * m)
            patterns.append((n, sorted(members.items(), reverse=True)))

    open_: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(room: int, n: int, pieces: list[tuple[int, int]]) -> None:
        if n:
            if room not in open_:
                open_[room] = []
                insort(rooms, room)
            open_[room].append((n, pieces))

    for length in reversed(free.order):
        left = free.counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                n, pieces = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                    rooms.pop(at)
            else:
                room, n, pieces = capacity, -(-left // (capacity // length)), []
            each = room // length
            full = min(n, left // each)
            rest = min(left - full * each, each - 1) if full < n else 0
            put(room - each * length, full, [*pieces, (length, each)])
            if rest:
                put(room - rest * length, 1, [*pieces, (length, rest)])
            put(room, n - full - bool(rest), pieces)
            left -= full * each + rest
    return patterns + [pattern for patterns_ in open_.values() for pattern in patterns_]


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first number, pieces in a sequence, first sequence, offset), sorted: where the pieces of a length go, by number."""
    rows, used, sequence = [], {}, 0
    for n, pieces in patterns:
        offset = 0
        for length, each in pieces:
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + n * each
            offset += length * each
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed_batches(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = places[:, 0] << 48 | places[:, 1]
    for batch in batches:
        length, number = (batch.column(batch.schema.get_field_index(name)).to_numpy() for name in ("length", "number"))
        _, first, each, sequence, offset = places[np.searchsorted(order, length << 48 | number, side="right") - 1].T
        rank = number - first
        columns = [pa.array(sequence + rank // each), pa.array(offset + rank % each * length)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    See ``document_pieces`` for the pieces. A sequence's pieces follow each other from
    offset 0 without gaps, and only pieces longer than ``capacity`` are cut. Rows with
    equal ids or texts are documents of their own. The pieces' numbers and lengths are kept
    in the shared folder, so texts are encoded once.
    """
    work_dir(documents.sparkSession)
    pieces = document_pieces(documents, tokenizer, capacity, end_id).withColumn("key", F.xxhash64("doc_id", "piece", "ids_crc32")).checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = _places(pack_lengths(counts, capacity))
    rows = numbered(pieces, "length", "key", "number").select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    names = {field.name: field.dataType.simpleString() for field in rows.schema.fields[:-1]}
    schema = ", ".join(f"{name} {kind}" for name, kind in {**names, "sequence_id": "long", "offset": "long"}.items())
    return rows.mapInArrow(partial(_placed_batches, places=places), schema)
