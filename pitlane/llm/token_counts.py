"""Token counts that follow edits without encoding a document anew.

A document is cut into short passages at places where the tokenizer always parts words. The
passages' lengths and token counts are the leaves of a segment tree whose inner nodes hold
sums. An edit finds its passages by descending the tree, encodes only them and, where the
cut beside them no longer holds, their neighbours, and updates the sums above.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitlane.llm.texts import slices

#: How the tokenizer parts a text before it pairs bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space.
_SPACE = "\t-\r \x85\xa0  -     　"
_PARTS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_IS_SPACE = re.compile(f"[{_SPACE}]")

_LEAF = 16
_REMEMBERED = 500_000


class TokenCounter(dict):
    """Token counts of a text's parts (white space and the word after it), remembered."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, part: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        count = len(self.encode(part))
        if len(part) < 64:
            self[part] = count
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, _PARTS.findall(text)))


counter = lru_cache(maxsize=1)(TokenCounter)


class CountedText:
    """A text with its token count, kept right under edits."""

    def __init__(self, text: str, tokens: TokenCounter):
        self.tokens, self.encoded = tokens, 0
        parts = _PARTS.findall(text)
        self.leaves = ["".join(parts[at : at + _LEAF]) for at in range(0, len(parts), _LEAF)] or [""]
        counts = np.fromiter(map(tokens.__getitem__, parts), np.int64, len(parts))
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        # node n has the children 2n and 2n + 1; columns: characters, tokens
        self.tree = np.zeros((2 * self.size, 2), np.int64)
        leaves = self.tree[self.size : self.size + len(self.leaves)]
        leaves[:, 0] = [len(leaf) for leaf in self.leaves]
        if len(parts):
            leaves[:, 1] = np.add.reduceat(counts, np.arange(0, len(parts), _LEAF))
        level = self.size
        while level > 1:
            self.tree[level // 2 : level] = self.tree[level : 2 * level : 2] + self.tree[level + 1 : 2 * level : 2]
            level //= 2

    @property
    def n_tokens(self) -> int:
        return int(self.tree[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (or the last leaf), and the place there."""
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.tree[node, 0] and self.tree[node + 1, 0]:
                at -= int(self.tree[node, 0])
                node += 1
        return node - self.size, at

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        self.encoded += len(text)
        node = leaf + self.size
        change = np.array([len(text), self.tokens.count(text)]) - self.tree[node]
        while node:
            self.tree[node] += change
            node //= 2

    def replace(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from place ``at`` by ``inserted``."""
        at = min(max(at, 0), int(self.tree[1, 0]))
        removed = min(max(removed, 0), int(self.tree[1, 0]) - at)
        first, begin = self._find(at)
        last, end = self._find(at + removed)
        text = self.leaves[first][:begin] + inserted + self.leaves[last][end:]
        # a cut holds between a character that is not white space and one that is
        low, high = first, last
        while low and (not self.leaves[low - 1] or not text or not _IS_SPACE.match(text[0]) or _IS_SPACE.match(self.leaves[low - 1][-1])):
            low -= 1
            text = self.leaves[low] + text
        while high + 1 < len(self.leaves) and (
            not self.leaves[high + 1] or not text or _IS_SPACE.match(text[-1]) or not _IS_SPACE.match(self.leaves[high + 1][0])
        ):
            high += 1
            text += self.leaves[high]
        for leaf in range(low, high + 1):
            if leaf != first and self.leaves[leaf]:
                self._set(leaf, "")
        self._set(first, text)


def _count_batches(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    tokens = counter(ranks)
    for part in slices(batches):
        before, after, length, encoded = [], [], [], []
        for text, edits in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
            counted = CountedText(text or "", tokens)
            before.append(counted.n_tokens)
            for edit in edits or ():
                if edit:
                    counted.replace(edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "")
            after.append(counted.n_tokens)
            length.append(int(counted.tree[1, 0]))
            encoded.append(counted.encoded)
        columns = [pa.array(x, pa.int64()) for x in (before, after, length, encoded)]
        yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_tokens", "edited_tokens", "edited_chars", "encoded_chars"])


def count_edited(documents: DataFrame, ranks: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``documents`` has doc_id, text and ``edits``, an array of (at, removed, inserted) that
    apply one after the other: at character ``at`` (from 0), ``removed`` characters give way
    to ``inserted``; places beyond the text mean its end. Null texts are empty, null edits
    change nothing. ``ranks`` is a file of byte-pair ranks. ``encoded_chars`` says how much
    text the edits made it encode again.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, edited_tokens long, edited_chars long, encoded_chars long"
    return documents.select("doc_id", "text", "edits").mapInArrow(partial(_count_batches, ranks=ranks), schema)
