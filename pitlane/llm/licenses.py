"""Licence notices and licence expressions in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a single pass
over a text's words. What follows a tag, such as ``(MIT OR Apache-2.0) AND CC-BY-4.0``, is
read as an expression: a shunting-yard parser weighs each licence by its operators.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from pitlane.llm.texts import LETTERS_AND_DIGITS, Words, slices, words

#: Phrases that always count, wherever they stand, and the labels they give.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further notices. Of notices that overlap, the longer one counts.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "bsd license": "bsd",
    "2 clause bsd license": "bsd-2-clause",
    "bsd 2 clause license": "bsd-2-clause",
    "3 clause bsd license": "bsd-3-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license": "agpl",
    "gnu affero general public license version 3": "agpl-3",
    "gnu free documentation license": "gfdl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc by 4 0": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: Words after which a licence expression stands.
TAGS = ("spdx license identifier", "license expression")

#: How much a licence restricts the use of a text, by the beginning of its label.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.1, "zlib": 0.1,
    "cc-by": 0.2, "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gfdl": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "all-rights-reserved": 1.0,
}
#: What a licence that is not listed restricts.
UNKNOWN = 0.5

#: An exception, as in ``GPL-2.0 WITH Classpath-exception-2.0``, halves what its licence restricts.
EXCEPTION = 0.5

_STRENGTH = {"or": 1, "and": 2, "with": 3}
_TOKENS = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*|\S")

FOUND = "array<struct<at: long, words: long, label: string, base: boolean, restriction: double>>"


def label_of(identifier: str) -> str:
    """A licence's label without what tells its variants apart: ``GPL-3.0-or-later`` is ``gpl-3``."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower().rstrip(".:"))
    label = re.sub(r"(\.0)+$", "", label)
    return re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc-by") else label


def restriction_of(label: str) -> float:
    """The value of the longest entry of ``RESTRICTION`` that the label begins with."""
    parts = label.split("-")
    known = (RESTRICTION.get("-".join(parts[:n])) for n in range(len(parts), 0, -1))
    return next((value for value in known if value is not None), UNKNOWN)


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """The licences that a lower-case expression names, and how much it restricts.

    ``and`` obliges to the stricter side, ``or`` leaves the choice of the milder one, and
    ``with`` adds an exception to a licence. The expression ends where the text no longer
    continues it. Operators without a right side and unclosed brackets do no harm; without
    any licence the result is None.
    """
    values: list[tuple[list[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return
        (right, strict), (left, own) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, own * EXCEPTION))
        else:
            values.append((left + right, max(own, strict) if operator == "and" else min(own, strict)))

    operand = True  # whether a licence or "(" comes next
    for token in _TOKENS.findall(expression):
        if operand and token == "(":
            waiting.append(token)
        elif operand and token[0].isalnum() and token not in _STRENGTH:
            label = label_of(token)
            values.append(([label], restriction_of(label)))
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and token in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[token]:
                apply()
            waiting.append(token)
            operand = True
        else:
            break
    if operand and waiting and waiting[-1] != "(":
        waiting.pop()
    while waiting:
        apply()
    return values[0] if values else None


@lru_cache(maxsize=4)
def _automaton(base: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...], tags: tuple[str, ...]) -> ahocorasick.Automaton:
    """All phrases with a space on both sides; each leads to its word count and what it stands for."""
    meanings: dict[str, list[tuple[str, str]]] = {}
    for kind, phrases in (("base", base), ("notice", notices), ("tag", tuple((tag, "") for tag in tags))):
        for phrase, label in phrases:
            meanings.setdefault(phrase, []).append((kind, label))
    automaton = ahocorasick.Automaton()
    for phrase, meaning in meanings.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, phrase.count(" ") + 1, meaning))
    automaton.make_automaton()
    return automaton


def _notices(text: str, found: Words, document: int, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str, bool, float]]:
    """The notices of one text, given as its words between single spaces."""
    rows, own = [], []
    at = seen = 0
    for end, (size, count, meanings) in automaton.iter(text):
        start = end + 1 - size
        # ends come in order but starts don't, so words are counted back from the end
        at += text.count(" ", seen, end)
        seen = end
        first = at - count
        for kind, label in meanings:
            if kind == "base":
                rows.append((first, count, label, True, restriction_of(label)))
            elif kind == "notice":
                while own and own[-1][0] >= first:  # inside the longer one that ends here
                    own.pop()
                if not own or own[-1][0] + own[-1][1] < first + count:
                    own.append((first, count, label, False, restriction_of(label)))
            else:
                begin = found.ends[found.first[document] + first + count - 1]
                line = found.data[begin : found.texts[document + 1]].tobytes().split(b"\n", 1)[0].decode()
                value = evaluate(line.lstrip(' \t:="'))
                if value:
                    rows += [(first, count, name, False, value[1]) for name in dict.fromkeys(value[0])]
    return sorted(rows + own)


def _scan(batches: Iterator[pa.RecordBatch], automaton_of, carry: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    automaton = automaton_of()
    kind = pa.list_(pa.struct([("at", pa.int64()), ("words", pa.int64()), ("label", pa.string()), ("base", pa.bool_()), ("restriction", pa.float64())]))
    names = [field.name for field in kind.value_type]
    for part in slices(batches):
        found = words(part.column(1), LETTERS_AND_DIGITS, lower=True)
        notices = [
            [dict(zip(names, row)) for row in _notices(f" {text.decode()} ", found, document, automaton)]
            for document, text in enumerate(found.joined())
        ]
        counts = pa.array(found.first[1:] - found.first[:-1], pa.int64())
        kept = [part.column(part.schema.get_field_index(name)) for name in carry]
        yield pa.RecordBatch.from_arrays([part.column(0), *kept, counts, pa.array(notices, kind)], ["doc_id", *carry, "n_words", "notices"])


def find_licenses(
    documents: DataFrame,
    base: Mapping[str, str] = BASE_PHRASES,
    notices: Mapping[str, str] = NOTICES,
    tags: tuple[str, ...] = TAGS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of every document, and its columns ``carry``.

    Words are runs of digits, letters and all that is not ASCII, with A-Z as a-z; phrases are
    given in such words with single spaces. A notice tells where it stands (``at`` counts
    words from 0), its label and how much it restricts the use of the text, from 0 to 1.
    Phrases of ``base`` all count (``base`` is true), also inside longer ones. Null and empty
    texts have no words and no notices; repeated rows are scanned each on its own.
    """
    rows = documents.select("doc_id", "text", *carry)
    kinds = "".join(f"{name} {rows.schema[name].dataType.simpleString()}, " for name in ("doc_id", *carry))
    automaton_of = partial(_automaton, tuple(base.items()), tuple(notices.items()), tuple(tags))
    return rows.mapInArrow(partial(_scan, automaton_of=automaton_of, carry=carry), f"{kinds}n_words long, notices {FOUND}")
