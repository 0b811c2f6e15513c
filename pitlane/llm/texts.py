"""Texts as NumPy arrays: where the words of many documents lie, and a 64-bit hash for each.

The functions here run inside tasks on Arrow record batches, so a word costs a few
vectorized byte operations and no Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words when words end at ASCII white space (0x20 and 0x09 to 0x0D).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words made of ASCII digits and lower-case letters and of all that is not ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BLOCK = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows whose texts together hold about ``limit`` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(x: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbours in ``x``."""
    n = len(x) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = x[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(_BASE) + x[k : k + n]
    return mix(out)


@dataclass
class Words:
    """The words of a run of documents, in order.

    ``data`` holds the bytes of all texts; word ``i`` is ``data[starts[i]:ends[i]]`` and
    document ``d`` has the words ``first[d]`` to ``first[d + 1] - 1``.
    """

    data: np.ndarray
    inside: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + _BLOCK, side="right")))
            block = self.data[begin : self.ends[to - 1]]
            power, inverse = _powers(len(block))
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[block] * power[: len(block)], out=sums[1:])
            starts, ends = self.starts[at:to] - begin, self.ends[at:to] - begin
            out[at:to] = (sums[ends] - sums[starts]) * inverse[starts]
            at = to
        return mix(out)

    def joined(self, kept: np.ndarray | None = None, spacing: bool = False) -> list[bytes]:
        """Each document's words (those that ``kept`` marks, else all) joined by one space.

        With ``spacing``, each word keeps the white space that follows it in the text.
        """
        limits = np.repeat(self.texts[1:], np.diff(self.first))
        starts, ends = self.starts, np.minimum(self.ends + 1, limits)
        if spacing and len(starts):
            ends = np.minimum(np.append(starts[1:], self.texts[-1]), limits)
        if kept is not None:
            starts, ends = starts[kept], ends[kept]
        change = np.zeros(len(self.data) + 1, np.int8)
        change[starts] += 1
        np.subtract.at(change, ends, 1)
        taken = np.cumsum(change[:-1], dtype=np.int8).view(bool)
        plain = (self.data if spacing else np.where(self.inside, self.data, np.uint8(0x20)))[taken]
        cuts = np.concatenate([[0], np.cumsum(taken, dtype=np.int64)])[self.texts]
        raw = plain.tobytes()
        return [raw[a:b].rstrip() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, _BLOCK) + 1
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


def words(texts: pa.Array, member: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find the words of an Arrow string array: the longest runs of bytes that ``member`` marks.

    Null texts have no words. ``lower`` turns A-Z into a-z first.
    """
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.empty(0, np.uint8)
    ends = ends - ends[0]
    if lower:
        raw = _LOWER[raw]
    inside = member[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[ends] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Words(raw, inside, ends, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, ends))
