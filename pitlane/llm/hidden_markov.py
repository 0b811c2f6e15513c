"""A hidden Markov language model for scoring documents.

Latent states emit symbols. The most frequent words are symbols of their own; all other
words share symbols by their last letters, and a word's part in its symbol follows from its
count. So the model has a bounded size, while the counts of all words, which grow with the
corpus, stay in a table that is joined. A text's probability is exact: it is the sum over
all paths of states, computed by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.texts import mix, slices, words
from pitlane.session import new_run_dir, work_dir

#: Words with symbols of their own, symbols for the endings of other words, and words whose counts go to all tasks.
OWN_SYMBOLS, ENDINGS, KNOWN_WORDS = 1 << 15, 1 << 12, 1 << 18

#: Training ends when a round over all documents raises the natural log likelihood by less than this a token.
SETTLED = 5e-4

_END = np.uint64(0x0E4D)
_SEGMENT = 256
_SLICE = 12 << 20


@dataclass
class Vocabulary:
    """The most frequent words, by hash, and the totals of the words behind each ending."""

    words: np.ndarray  # sorted
    counts: np.ndarray
    symbols: np.ndarray  # a word's own symbol, or that of its ending
    ending_totals: np.ndarray  # of each ending: tokens, plus different words, plus 1


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # rows are symbols, columns states


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of the tokens of texts, and each text's first token; texts end with an end token."""
    found = words(texts, lower=True)
    tail = np.zeros(len(found.starts), np.int64)
    for back in (1, 2, 3):
        at = found.ends - back
        tail = tail * 257 + np.where(at >= found.starts, found.data[np.maximum(at, 0)].astype(np.int64) + 1, 0) if len(at) else tail
    hashes = np.insert(found.hashes(), found.first[1:], _END)
    endings = np.insert(tail * 2654435761 % 2**32 % ENDINGS, found.first[1:], 0)
    return hashes, endings, found.first + np.arange(len(found.first))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def merged() -> np.ndarray:
        word, ending, count = np.concatenate(held, axis=1) if held else np.empty((3, 0), np.int64)
        order = np.argsort(word, kind="stable")
        starts = np.flatnonzero(np.diff(word[order], prepend=word[order][:1] - 1)) if len(word) else order
        return np.stack([word[order][starts], ending[order][starts], np.add.reduceat(count[order], starts) if len(starts) else count])

    for part in slices(batches):
        hashes, endings, _ = _tokens(part.column(0))
        word, at, count = np.unique(hashes.view(np.int64), return_index=True, return_counts=True)
        held.append(np.stack([word, endings[at], count]))
        size += len(word)
        if size > 2_000_000:
            held = [merged()]
            size = held[0].shape[1] if held[0].shape[1] < 1_000_000 else 0
            if not size:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["word", "ending", "count"])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["word", "ending", "count"])


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), ``ending`` and ``count`` of all tokens of the documents' texts, the end token included."""
    counts = documents.select("text").mapInArrow(_count_batches, "word long, ending long, count long")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Bring about ``KNOWN_WORDS`` of the most frequent words and the totals of the others' endings to the driver.

    A histogram of counts, in steps of about 1 %, tells how frequent these words are, so tasks
    send no other words. Of the step that would exceed the number, hashes choose the rest.
    """
    counts = counts.withColumn("level", F.floor(F.log2("count") * 64))
    levels = counts.groupBy("level").agg(F.count("*").alias("words")).toPandas().sort_values("level", ascending=False)
    within = levels["words"].cumsum() <= KNOWN_WORDS
    more = levels[~within].head(1)
    lowest = int(levels["level"][within].min()) if within.any() else 1 << 30
    chosen = F.col("level") >= lowest
    if len(more):
        share = (KNOWN_WORDS - int(levels["words"][within].sum())) / int(more["words"].iloc[0])
        chosen |= (F.col("level") == int(more["level"].iloc[0])) & (F.col("word") < int((share - 0.5) * 2.0**64))
    top = counts.filter(chosen).select("word", "ending", "count").toPandas().sort_values(["count", "word"], ascending=[False, True])
    word, ending, count = (top[name].to_numpy(np.int64) for name in ("word", "ending", "count"))
    own = np.arange(len(word)) < OWN_SYMBOLS
    own |= word == _END.astype(np.int64)
    ends = counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    totals = np.ones(ENDINGS)
    totals[ends["ending"].to_numpy(np.int64)] += (ends["tokens"] + ends["words"]).to_numpy(np.float64)
    np.subtract.at(totals, ending[own], count[own] + 1.0)
    symbols = np.where(own, np.cumsum(own) - 1 + ENDINGS, ending)
    order = np.argsort(word.view(np.uint64))
    return Vocabulary(word.view(np.uint64)[order], count[order], symbols[order], totals)


def _symbols(hashes: np.ndarray, endings: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each token's symbol, and its count, or -1 where the vocabulary doesn't have it."""
    if not len(vocabulary.words):
        return endings, np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
    known = vocabulary.words[at] == hashes
    return np.where(known, vocabulary.symbols[at], endings), np.where(known, vocabulary.counts[at], -1)


def _by_step(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many are longer than 0, 1, 2, ... tokens."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    return order, np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")


def log_likelihoods(symbols: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """Natural logarithms of the sequences' probabilities, by the scaled forward recursion."""
    order, active = _by_step(first)
    starts, total = first[:-1][order], np.zeros(len(order))
    state = np.repeat(model.start[None, :], len(order), axis=0)
    for step, n in enumerate(active.tolist()):
        state = (state[:n] if step == 0 else state[:n] @ model.moves) * model.emits[symbols[starts[:n] + step]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def _segments(first: np.ndarray) -> np.ndarray:
    """Where the segments of up to 256 tokens begin into which sequences are cut, and the end of the last one."""
    pieces = -(-np.diff(first) // _SEGMENT)
    cuts = np.repeat(first[:-1], pieces) + _SEGMENT * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return np.append(cuts, first[-1])


def expected_counts(symbols: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch: expected starts, moves and emissions over segments of up to 256 tokens, and the segments' log likelihood."""
    cuts = _segments(first)
    order, active = _by_step(cuts)
    starts, k = cuts[:-1][order], len(model.start)
    ends = np.cumsum(active)
    begins = ends - active
    # first all segments' first tokens, then all second ones, and so on: each step reads one run of rows
    step = np.repeat(np.arange(len(active)), active)
    symbols = symbols[starts[np.arange(len(step)) - begins[step]] + step]
    likely, start, step_moves = model.emits.astype(np.float32)[symbols], model.start.astype(np.float32), model.moves.astype(np.float32)
    forward, scales, ones = np.empty_like(likely), np.empty((len(symbols), 1), np.float32), np.ones((k, 1), np.float32)
    state = np.repeat(start[None, :], len(order), axis=0)
    for step, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist())):
        state = (state if step == 0 else state[: end - begin] @ step_moves) * likely[begin:end]
        scales[begin:end] = state @ ones
        state /= scales[begin:end]
        forward[begin:end] = state
    likely /= scales
    moves, later = np.zeros((k, k)), np.ones((len(order), k), np.float32)
    for step in range(len(active) - 1, -1, -1):
        begin, end = begins[step], ends[step]
        if step + 1 < len(active):
            n = active[step + 1]
            ahead = later[:n] * likely[end : end + n]
            moves += forward[begin : begin + n].T @ ahead
            later[:n] = ahead @ step_moves.T
        forward[begin:end] *= later[: end - begin]
    forward /= forward @ ones
    emits = np.stack([np.bincount(symbols, forward[:, s], len(model.emits)) for s in range(k)], 1)
    return forward[: len(order)].sum(axis=0, dtype=float), moves * model.moves, emits, float(np.log(scales).sum(dtype=float))


def _fitted(start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
    """The model that expected counts give, smoothed so that every symbol can occur in every state."""
    overall = emits.sum(axis=1) + 1.0
    emits = emits + 200.0 * (overall / overall.sum())[:, None]
    moves = moves + 0.1
    return Model((start + 1) / (start + 1).sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _symbol_batches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Each text's symbols, two bytes each."""
    for part in slices(batches):
        hashes, endings, first = _tokens(part.column(0))
        symbols = _symbols(hashes, endings, shared.value)[0].astype(np.uint16)
        buffers = [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(symbols)]
        yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), part.num_rows, buffers)], ["symbols"])


def _expected_batches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model = shared.value
    k = len(model.start)
    sums = None
    for part in slices(batches, "symbols", limit=2 << 20):
        texts = part.column(0).to_pylist()
        first = np.cumsum([0, *map(len, texts)]) // 2
        counts = expected_counts(np.frombuffer(b"".join(texts), np.uint16), first, model)
        sums = counts if sums is None else tuple(a + b for a, b in zip(sums, counts))
    if sums is not None:
        rows = np.concatenate([np.full((1, k), sums[3] / k), sums[0][None, :], sums[1], sums[2]])
        at = np.flatnonzero(rows.sum(axis=1))
        values = pa.FixedSizeListArray.from_arrays(pa.array(rows[at].ravel().astype(np.float32)), k)
        yield pa.RecordBatch.from_arrays([pa.array(at), values.cast(pa.list_(pa.float32()))], ["row", "expected"])


def _segment_batches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """The symbols of every segment of texts, with a number that puts segments in random order."""
    for part in slices(batches):
        hashes, endings, first = _tokens(part.column(1))
        symbols, cuts = _symbols(hashes, endings, shared.value)[0], _segments(first)
        text = np.searchsorted(first, cuts[:-1], side="right") - 1
        seed = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)[text]
        chance = mix(seed + (cuts[:-1] - first[text]).astype(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(chance), pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(symbols.astype(np.int32)))], ["chance", "symbols"])


def train(
    documents: DataFrame, vocabulary: Vocabulary, states: int = 8, sample: int = 1500, segments: int = 4000, sample_rounds: int = 15, settled: float = SETTLED
) -> Model:
    """Fit the model to the texts of ``documents`` (doc_id, text).

    Baum-Welch starts from chance and runs ``sample_rounds`` times on up to ``segments``
    segments of 256 tokens, drawn from anywhere in the texts of about ``sample``
    documents, which tells the states apart. From there it runs over all documents until a
    round raises their log likelihood by less than ``settled`` a token. Tasks send the
    expected counts of the symbols they met, which are summed by symbol, so the driver gets
    one row for each symbol.
    """
    spark = documents.sparkSession
    chosen = documents.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    vocabulary = spark.sparkContext.broadcast(vocabulary)
    texts = documents.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select(F.xxhash64("doc_id").alias("seed"), "text")
    cut = texts.mapInArrow(partial(_segment_batches, shared=vocabulary), "chance long, symbols array<int>")
    drawn = [row["symbols"] for row in cut.orderBy("chance", "symbols").limit(segments).collect()]
    symbols = np.array([symbol for segment in drawn for symbol in segment], np.int64)
    first = np.cumsum([0, *map(len, drawn)])
    size = ENDINGS + OWN_SYMBOLS + 1
    chance = np.random.default_rng(1)
    emits = np.bincount(symbols, minlength=size)[:, None] * chance.uniform(0.5, 1.5, (size, states))
    model = _fitted(np.ones(states), 1.0 + 50 * states * np.eye(states), emits)
    for _ in range(sample_rounds if len(symbols) else 0):
        model = _fitted(*expected_counts(symbols, first, model)[:3])
    folder = f"{new_run_dir(spark, 'symbols')}/texts"
    known = documents.select("text").mapInArrow(partial(_symbol_batches, shared=vocabulary), "symbols binary")
    known.write.parquet(folder)
    known = spark.read.schema("symbols binary").parquet(folder)  # in fewer and larger partitions than the texts
    before, gain = -np.inf, np.inf
    while gain > settled:
        shared = spark.sparkContext.broadcast(model)
        rows = known.mapInArrow(partial(_expected_batches, shared=shared), "row long, expected array<float>")
        sums = rows.groupBy("row").agg(*(F.sum(F.get("expected", F.lit(s))).alias(f"s{s}") for s in range(states))).toPandas()
        table = np.zeros((2 + states + size, states))
        table[sums["row"].to_numpy(np.int64)] = sums.drop(columns="row").to_numpy(np.float64)
        model = _fitted(table[1], table[2 : 2 + states], table[2 + states :])
        likelihood = table[0].sum() / max(table[2 + states :].sum(), 1.0)
        before, gain = likelihood, likelihood - before
    return model


def _score_batches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    vocabulary, model = shared.value
    for part in slices(batches, limit=_SLICE):
        hashes, endings, first = _tokens(part.column(1))
        symbols, counts = _symbols(hashes, endings, vocabulary)
        text = np.repeat(np.arange(part.num_rows), np.diff(first))
        sums = lambda values: np.bincount(text, values, part.num_rows)
        log_counts = np.log10(np.maximum(counts, 0) + 1.0)
        ending = symbols < ENDINGS
        parts = np.where(ending, log_counts - np.log10(vocabulary.ending_totals[np.where(ending, symbols, 0)]), 0.0)
        score = log_likelihoods(symbols, first, model) / np.log(10) + sums(parts)
        rare = counts < 0
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(text[rare], minlength=part.num_rows))).astype(np.int32), pa.array(hashes[rare].view(np.int64)))
        columns = [pa.array(x) for x in (np.diff(first), sums(counts > 0).astype(np.int64), sums(log_counts), score)]
        yield pa.RecordBatch.from_arrays([part.column(0), *columns, lists], ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])


def score_documents(documents: DataFrame, training: DataFrame, states: int = 8) -> DataFrame:
    """Log10 probabilities of the texts of ``documents`` under a model of the texts of ``training``.

    Tokens are words between ASCII white space, A-Z as a-z, and one end token for each text;
    null texts are empty. ``score`` is the hidden Markov model's. ``base_score`` is that of
    smoothed word counts: a token with count c among N tokens and V different ones counts
    log10((c + 1) / (N + V + 1)). ``n_known`` tokens of ``n_tokens`` occur in training, which
    has ``train_tokens``. Every row gets a score of its own, repeated rows too.
    """
    spark = documents.sparkSession
    work_dir(spark)
    counts = count_words(training).checkpoint()
    total, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    vocabulary = build_vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocabulary, train(training, vocabulary, states)))
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(
        partial(_score_batches, shared=shared), f"doc_id {kind}, n_tokens long, n_known long, base double, score double, rare array<long>"
    )
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "count"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("count") + 1)).alias("more"), F.count("*").alias("found"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
