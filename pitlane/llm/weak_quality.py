"""Telling junk and abuse from usable documents with few or no hand-made labels.

Heuristic labellers vote on every document: each looks at one sign, errs in its own way, and
may abstain. Annotators' labels, where there are any, count as one more labeller.
Expectation-maximisation over the counts of all vote patterns estimates how reliable each
labeller is and how likely each pattern means a bad document. These posterior labels then
train linear scorers on hashed features, which also judge documents on which the labellers
say little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.texts import LETTERS_AND_DIGITS, Words, mix, slices, words
from pitlane.session import work_dir

#: Signs of junk: below the first value a labeller votes good, above the second one bad, else it abstains.
JUNK_SIGNS = {
    "symbols among characters": (0.04, 0.10),
    "capitals among letters": (0.20, 0.50),
    "words without letters": (0.10, 0.25),
    "words like the one before": (0.03, 0.15),
    "words ending in two symbols": (0.02, 0.20),
    "words met before, in texts of some length": (0.80, 0.90),
}

#: Abusive words by kind and language. There is a labeller for each list: it votes bad if one of its words occurs, else good on
#: texts in its language, and abstains on others. A word stands in one list only, and new ones must not be harmless in another language.
ABUSE = {
    "stupidity": {
        "en": "idiot idiots moron morons stupid dumb dumbass imbecile cretin dimwit halfwit retard retarded",
        "de": "dumm dumme dummer dummkopf dummköpfe trottel vollidiot vollidioten idioten schwachkopf blöd blöde blödmann volldepp hirnlos",
        "fr": "idiote idiotes stupide stupides débile débiles crétin crétins crétine abruti abrutie abrutis imbécile imbéciles",
        "es": "idiota idiotas estúpido estúpida estúpidos estúpidas imbécil tonta tontos tarado tarada gilipollas cretino",
    },
    "contempt": {
        "en": "loser losers scum clown clowns trash garbage vermin filth pig pigs bastard bitch asshole jerk creep",
        "de": "abschaum arschloch arschlöcher miststück schwein schweine drecksau dreckskerl wichser hurensohn schlampe versager ungeziefer",
        "fr": "connard connards connasse salaud salauds salope salopes raclure enfoiré enfoirés pourriture racaille vermine",
        "es": "escoria cabrón cabrones cabrona puta hijoputa perdedor perdedora perdedores payaso payasos cerdo cerdos malnacido",
    },
    "disgust": {
        "en": "pathetic worthless disgusting useless repulsive revolting despicable hideous",
        "de": "erbärmlich erbärmliche erbärmlicher wertlos wertlose widerlich widerliche widerlicher ekelhaft ekelhafte abscheulich",
        "fr": "pathétique pathétiques minable minables dégoûtant dégoûtante répugnant répugnante écœurant méprisable méprisables",
        "es": "patético patética patéticos asqueroso asquerosa asquerosos repugnante repugnantes despreciable despreciables inútil inútiles",
    },
}

#: Frequent words that tell a text's language.
_FREQUENT = {
    "en": "the and of to in is that it was for with",
    "de": "der die und das den von zu mit sich ist",
    "fr": "le les des et une du est dans pour au",
    "es": "el los las y una del es por con para",
}

#: How many labellers of abuse there are.
_ABUSE_LABELLERS = len(ABUSE) * len(_FREQUENT)

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True
_KINDS = np.full(256, 3, np.uint8)  # other ASCII marks
_KINDS[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KINDS[0x80:] = 2
_KINDS[list(b"0123456789")] = 4
_KINDS[_SYMBOLS] = 5

#: The labellers' thresholds are strict: of good documents, each calls at most this share bad.
FALSE_ALARMS = 0.002

SHAPES, WORD_FEATURES = 6**3 * 8, 1 << 20

#: Words also count by their first bytes, so that inflected forms of a word teach together.
_PREFIXES = (4, 5, 7)


def _per_text(found: Words, values: np.ndarray) -> np.ndarray:
    """Sums of word values by document."""
    return np.bincount(found.document_of_word(), values, len(found.first) - 1)


def _like_previous(found: Words, names: np.ndarray) -> np.ndarray:
    same = np.zeros(len(names), bool)
    same[1:] = names[1:] == names[:-1]
    same[found.first[:-1][np.diff(found.first) > 0]] = False
    return same


def _junk_votes(found: Words, names: np.ndarray) -> np.ndarray:
    """A vote of each labeller (row) on each document: 0 abstains, 1 says good, 2 says bad."""
    kinds = _KINDS[found.data]
    filled = np.flatnonzero(np.diff(found.texts))

    def sums(marked: np.ndarray) -> np.ndarray:
        out = np.zeros(len(found.texts) - 1)
        if len(filled):
            out[filled] = np.add.reduceat(marked, found.texts[filled], dtype=np.int64)
        return out

    last, before = found.ends - 1, np.maximum(found.ends - 2, found.starts)
    n = np.maximum(np.diff(found.first), 1)
    shares = [
        sums(kinds == 5) / np.maximum(sums(found.inside), 1),
        sums(kinds == 1) / np.maximum(sums(kinds <= 1), 1),
        _per_text(found, ~np.logical_or.reduceat(kinds <= 2, found.starts) if len(names) else names) / n,
        _per_text(found, _like_previous(found, names)) / n,
        _per_text(found, _SYMBOLS[found.data[last]] & _SYMBOLS[found.data[before]]) / n,
        np.where(n > 40, 1 - _different(found, names) / np.minimum(n, 300), 0),
    ]
    return np.array([np.where(share > high, 2, np.where(share < low, 1, 0)) for share, (low, high) in zip(shares, JUNK_SIGNS.values())])


def _different(found: Words, names: np.ndarray, bits: int = 10) -> np.ndarray:
    """About how many different words each document has, up to some hundreds."""
    place = found.document_of_word() << bits | (names >> np.uint64(64 - bits)).astype(np.int64)
    met = np.zeros((len(found.first) - 1) << bits, bool)
    met[place] = True
    return met.reshape(-1, 1 << bits).sum(axis=1)


def _names(group: str) -> np.ndarray:
    return words(pa.array([group]), LETTERS_AND_DIGITS).hashes()


_KINDS_OF_ABUSE = [np.sort(_names(" ".join(groups.values()))) for groups in ABUSE.values()]
_TELLING = np.unique(np.concatenate([*_KINDS_OF_ABUSE, _names(" ".join(_FREQUENT.values()))]))


def _places(names: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Where the words are that stand in a sorted list."""
    return np.flatnonzero(listed[np.minimum(np.searchsorted(listed, names), len(listed) - 1)] == names)


def _abuse_votes(plain: Words, names: np.ndarray) -> np.ndarray:
    """A vote of each labeller (row) on each document, as in ``_junk_votes``."""
    at = _places(names, _TELLING)
    names, document, n = names[at], plain.document_of_word()[at], len(plain.first) - 1
    met = lambda group: np.bincount(document[np.isin(names, _names(group))], minlength=n)
    silent = {language: np.where(met(group) >= np.maximum(0.05 * np.diff(plain.first), 1), 1, 0) for language, group in _FREQUENT.items()}
    return np.array([np.where(met(group) > 0, 2, silent[language]) for groups in ABUSE.values() for language, group in groups.items()])


def _patterns(votes: np.ndarray) -> np.ndarray:
    """The votes on each document as the digits of one number to the base 3."""
    return (votes * 3 ** np.arange(len(votes))[:, None]).sum(axis=0)


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=1 << 20):
        found = words(part.column(1))
        plain = words(part.column(1), LETTERS_AND_DIGITS, lower=True)
        votes = _junk_votes(found, found.hashes()), _abuse_votes(plain, plain.hashes())
        columns = [pa.array(_patterns(x).astype(np.int64)) for x in votes]
        yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "junk", "abuse"])


def posteriors(patterns: dict[int, int], labellers: int, rounds: int = 100) -> dict[int, float]:
    """How likely a document with each vote pattern is bad, given how often each pattern occurs.

    Each labeller has its own probabilities of calling good and bad documents bad when it
    votes; abstaining tells nothing. They start from the belief that votes are mostly right,
    and expectation-maximisation fits them and the share of bad documents to the counts.
    """
    if not patterns:
        return {}
    keys = np.array(list(patterns))
    n = np.array(list(patterns.values()), float)
    votes = np.eye(3)[keys[:, None] // 3 ** np.arange(labellers) % 3][:, :, 1:]  # pattern, labeller, vote
    chance = np.array([[[1 - FALSE_ALARMS, FALSE_ALARMS]] * labellers, [[0.5, 0.5]] * labellers])
    bad = 0.1
    for _ in range(rounds):
        logs = np.einsum("plv,clv->pc", votes, np.log(chance)) + np.log([1 - bad, bad])
        share = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
        weights = np.stack([n * (1 - share), n * share])
        counts = np.einsum("cp,plv->clv", weights, votes) + 0.1
        chance = counts / counts.sum(axis=2, keepdims=True)
        alarms = np.minimum(chance[0, :, 1], FALSE_ALARMS)
        chance[0] = np.stack([1 - alarms, alarms], 1)
        bad = np.clip(weights[1].sum() / n.sum(), 1e-6, 1 - 1e-6)
    return dict(zip(keys.tolist(), share.tolist()))


def _shapes(found: Words, names: np.ndarray) -> np.ndarray:
    """A number for how each word looks: its first and last two bytes, its length, and whether it repeats."""
    ends = [found.starts, np.maximum(found.ends - 2, found.starts), found.ends - 1]
    length = np.minimum((found.ends - found.starts) // 5, 3)
    shape = sum(_KINDS[found.data[at]].astype(np.int64) * 6**power for power, at in enumerate(ends)) if len(names) else np.empty(0, np.int64)
    return (shape * 4 + length) * 2 + _like_previous(found, names)


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document and feature numbers of every different word of each document, of its first bytes, and of its kind of abuse."""
    found = words(texts, LETTERS_AND_DIGITS, lower=True)
    names, document, n = found.hashes(), found.document_of_word(), len(found.starts)
    _, first = np.unique(mix(document.astype(np.uint64)) ^ names, return_index=True)
    first.sort()
    names, document, starts, length = names[first], document[first], found.starts[first], (found.ends - found.starts)[first]
    features, owners, begin = [names], [document], np.zeros(len(first), np.uint64)
    for k in range(max(_PREFIXES) if n else 0):
        begin = begin << np.uint64(8) | found.data[np.minimum(starts + k, len(found.data) - 1)].astype(np.uint64)
        if k + 1 in _PREFIXES:
            long = length > k
            features.append(mix(begin[long] * np.uint64(8) + np.uint64(k)))
            owners.append(document[long])
    for k, listed in enumerate(_KINDS_OF_ABUSE):
        # four times the weight of a word, so that few examples suffice to learn it, in any language
        abusive = np.repeat(np.unique(document[_places(names, listed)]), 4)
        features.append(mix(np.full(len(abusive), k, np.uint64)))
        owners.append(abusive)
    owner, feature = np.concatenate(owners), (np.concatenate(features) % np.uint64(WORD_FEATURES)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return owner[order], feature[order].astype(np.int32)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=1 << 20):
        found = words(part.column(1))
        shapes = np.bincount(found.document_of_word() * SHAPES + _shapes(found, found.hashes()), minlength=part.num_rows * SHAPES).reshape(-1, SHAPES)
        document, feature = _word_features(part.column(1))
        ends = np.searchsorted(document, np.arange(part.num_rows + 1)).astype(np.int32)
        at = shapes.nonzero()
        own = np.searchsorted(at[0], np.arange(part.num_rows + 1)).astype(np.int32)
        share = shapes[at] / np.maximum(np.diff(found.first), 1)[at[0]]
        columns = [pa.ListArray.from_arrays(own, pa.array(at[1])), pa.ListArray.from_arrays(own, pa.array(share)), pa.ListArray.from_arrays(ends, pa.array(feature))]
        yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "shapes", "shares", "words"])


@dataclass
class Scorer:
    """A linear scorer: positive means bad."""

    weights: np.ndarray
    bias: float


def fit_scorer(document: np.ndarray, feature: np.ndarray, value: np.ndarray, labels: np.ndarray, size: int, penalty: float, rounds: int = 150) -> Scorer:
    """Logistic regression on soft labels; features that fewer than three documents have stay at 0."""
    kept = (np.bincount(feature, minlength=size) >= 3)[feature]
    document, value = document[kept], value[kept]
    used, feature = np.unique(feature[kept], return_inverse=True)
    weights, bias, squares, bias_squares = np.zeros(len(used)), 0.0, np.full(len(used), 1e-8), 1e-8
    for _ in range(rounds if len(labels) else 0):
        score = np.bincount(document, weights[feature] * value, len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) / len(labels)
        gradient = np.bincount(feature, error[document] * value, len(used)) + penalty * weights
        squares += gradient**2
        bias_squares += error.sum() ** 2
        weights -= 0.5 * gradient / np.sqrt(squares)
        bias -= 0.5 * error.sum() / np.sqrt(bias_squares)
    out = np.zeros(size)
    out[used] = weights
    return Scorer(out, bias)


def _score_batches(batches: Iterator[pa.RecordBatch], shared, carry: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    junk, abuse = shared.value
    for part in slices(batches, limit=1 << 20):
        found = words(part.column(1))
        shape = _per_text(found, junk.weights[_shapes(found, found.hashes())]) / np.maximum(np.diff(found.first), 1) + junk.bias
        document, feature = _word_features(part.column(1))
        word = np.bincount(document, abuse.weights[feature], part.num_rows) + abuse.bias
        kept = [part.column(part.schema.get_field_index(name)) for name in carry]
        yield pa.RecordBatch.from_arrays([part.column(0), *kept, pa.array(shape), pa.array(word)], ["doc_id", *carry, "junk_score", "abuse_score"])


def train_scorers(documents: DataFrame, labels: DataFrame | None = None, sample: int = 6000) -> tuple[Scorer, Scorer]:
    """The scorers for junk and for abuse.

    All documents are voted on, and the posterior labels come from the votes on all.
    ``labels`` (doc_id, quality 0 or 1, toxic 0 or 1) adds annotators' votes. The
    scorers learn from up to ``sample`` documents: for each question, half with and half
    without a bad vote. Only their features come to the driver.
    """
    work_dir(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    votes = rows.mapInArrow(_vote_batches, f"doc_id {kind}, junk long, abuse long").checkpoint()
    if labels is not None:
        vote = lambda bad: F.when(bad, 2).when(~bad, 1).otherwise(0)
        marks = labels.groupBy("doc_id").agg(F.max(vote(F.col("quality") == 0)).alias("is_junk"), F.max(vote(F.col("toxic") == 1)).alias("is_abuse"))
        add = lambda name, labellers: F.col(name) + F.coalesce(f"is_{name}", F.lit(0)) * 3**labellers
        votes = votes.join(marks, "doc_id", "left").select("doc_id", add("junk", len(JUNK_SIGNS)).alias("junk"), add("abuse", _ABUSE_LABELLERS).alias("abuse")).checkpoint()
    likely, chosen, silent = {}, [], {"junk": [0]}
    for name, labellers in (("junk", len(JUNK_SIGNS) + 1), ("abuse", _ABUSE_LABELLERS + 1)):
        counts = {row[name]: row["count"] for row in votes.groupBy(name).count().collect()}  # at most 3 ** labellers rows
        likely[name] = posteriors(counts | {0: counts.get(0, 0)}, labellers) if counts else {0: 0.5}
        if name == "abuse":
            # good votes that hardly move the odds, as those of labellers whose words don't occur in the corpus, tell as little as none
            odds = lambda pattern: np.log(np.clip(likely[name][pattern], 1e-9, None) / np.clip(1 - likely[name][pattern], 1e-9, None))
            good_only = [pattern for pattern in likely[name] if all(pattern // 3**k % 3 < 2 for k in range(labellers))]
            silent[name] = [pattern for pattern in good_only if abs(odds(pattern) - odds(0)) < 1]
        bad = F.exists(F.array(*(F.lit(3**k) for k in range(labellers))), lambda unit: F.floor(F.col(name) / unit) % 3 == 2)
        for side in (bad, ~bad):
            chosen.append(votes.filter(side & ~F.col(name).isin(silent[name])).dropna(subset=["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 4))
    picked = chosen[0].union(chosen[1]).union(chosen[2]).union(chosen[3]).dropDuplicates(["doc_id"])
    features = rows.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi").mapInArrow(
        _feature_batches, f"doc_id {kind}, shapes array<long>, shares array<double>, words array<int>"
    )
    table = features.join(F.broadcast(picked), "doc_id").limit(2 * sample).toArrow()
    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy()
    owner = lambda name: np.repeat(np.arange(table.num_rows, dtype=np.int32), [len(x) for x in table.column(name)])
    target = lambda name: np.array([likely[name][x] for x in table.column(name).to_pylist()])
    junk = fit_scorer(owner("shapes"), flat("shapes"), flat("shares"), target("junk"), SHAPES, 1e-5)
    told = ~np.isin(table.column("abuse").to_numpy(), silent["abuse"])
    row = np.cumsum(told) - 1
    document, feature = owner("words"), flat("words")
    kept = told[document]
    abuse = fit_scorer(row[document[kept]], feature[kept], np.ones(kept.sum()), target("abuse")[told], WORD_FEATURES, 1e-3)
    return junk, abuse


def score_quality(documents: DataFrame, labels: DataFrame | None = None, sample: int = 6000, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``junk_score``, ``abuse_score`` and ``keep`` of every document.

    Scores are log odds; ``keep`` is false if either is positive. Null and empty texts hold
    no sign of either. The columns ``carry`` of the documents come along. Repeated rows get
    equal scores, and a row without doc_id is scored but teaches nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train_scorers(documents, labels, sample))
    rows = documents.select("doc_id", "text", *(name for name in carry if name != "text"))
    kinds = "".join(f"{name} {rows.schema[name].dataType.simpleString()}, " for name in ("doc_id", *carry))
    scored = rows.mapInArrow(partial(_score_batches, shared=shared, carry=carry), f"{kinds}junk_score double, abuse_score double")
    return scored.withColumn("keep", (F.col("junk_score") <= 0) & (F.col("abuse_score") <= 0))
