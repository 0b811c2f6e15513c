"""Licence notices against a plain search, and expressions against hand-worked values. All texts are made up."""

import random
import re

import pytest

from pitlane.llm.licenses import BASE_PHRASES, NOTICES, evaluate, find_licenses, label_of, restriction_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def places(text, phrases):
    words = plain_words(text)
    split = [(phrase.split(), label) for phrase, label in phrases.items()]
    return sorted((at, len(own), label) for own, label in split for at in range(len(words)) if words[at : at + len(own)] == own)


def test_notices_equal_plain_search(spark):
    chance = random.Random(4)
    pieces = [*NOTICES, *BASE_PHRASES, "cc by nc cc by nc nd", "Under the MIT-License", "river", "Größe", "mit", "license", "\n", "nc"]
    texts = [" ".join(chance.choice(pieces) for _ in range(chance.choice([0, 1, 5, 40]))) for _ in range(80)]
    texts += [None, "", " \n", "cc by nc " * 300, "river " * 100_000 + "mit license", "ccby nc", "under the mit licensee"]
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, texts[3], "x", 1)], "doc_id long, text string, notices string, at int")
    for row in find_licenses(table).collect():
        text = texts[3 if row.doc_id is None else row.doc_id]
        assert row.n_words == len(plain_words(text))
        assert [(n.at, n.words, n.label) for n in row.notices if n.base] == places(text, BASE_PHRASES)
        every = places(text, NOTICES)
        longest = [a for a in every if not any(b != a and b[0] <= a[0] and a[0] + a[1] <= b[0] + b[1] and b[1] > a[1] for b in every)]
        assert sorted((n.at, n.words, n.label) for n in row.notices if not n.base) == longest
    assert find_licenses(table.limit(0)).count() == 0


@pytest.mark.parametrize("expression, labels, restriction", [
    ("mit", ["mit"], 0.1),
    ("mit or gpl-3.0-only", ["mit", "gpl-3"], 0.1),
    ("mit and gpl-3.0-or-later", ["mit", "gpl-3"], 0.7),
    ("mit or isc and gpl-2.0", ["mit", "isc", "gpl-2"], 0.1),
    ("(mit or isc) and gpl-2.0", ["mit", "isc", "gpl-2"], 0.7),
    ("gpl-2.0 with classpath-exception-2.0 */", ["gpl-2"], 0.35),
    ("apache-2.0 and", ["apache-2"], 0.1),
    ("((cc-by-nc-4.0", ["cc-by-nc"], 0.9),
    ("mit this file is", ["mit"], 0.1),
])
def test_expressions(expression, labels, restriction):
    assert evaluate(expression) == (labels, pytest.approx(restriction))


def test_expressions_without_licence():
    assert [evaluate(text) for text in ("", "and mit", ")", "*/")] == [None] * 4
    assert label_of("CC-BY-SA-4.0") == "cc-by-sa" and restriction_of("made-up-1") == 0.5


def test_tags_lead_to_expressions(spark):
    text = "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND ISC\nmore or less"
    notices = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().notices
    assert {(n.at, n.label, n.restriction) for n in notices} == {(0, "mit", 0.1), (0, "gpl-3", 0.1), (0, "isc", 0.1)}
