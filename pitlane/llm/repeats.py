"""Removing passages that an earlier document already has, found by recompression.

Recompression replaces neighbouring symbols by new ones, round after round. Which
neighbours pair up, and the new symbol's name, follow from the two symbols alone, so all
tasks name alike without sharing a dictionary, and equal passages get equal symbols except
near their ends. Equal neighbours (runs) never pair up, so a run keeps all its joints,
which then count once. After a few rounds the joints between symbols are sparse, and every
repeat long enough has the same joints inside: joints that several documents share reveal
the repeats, and only windows around them are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.texts import Words, mix, slices, spans, words

_NONE = np.uint64(2**64 - 1)
_LAST = 2**63 - 1

#: Keys and the ids of texts only choose what to compare, so 48 bits do, and less is shuffled.
_SPARED = np.uint64(16)


def _rounds(width: int) -> int:
    """How many rounds leave at least one joint inside every window of ``width`` words.

    After r rounds a symbol spans up to 2^r words, and the 2^(r-1) words on each side of a
    place decide whether it is a joint.
    """
    return max(1, (width + 1).bit_length() - 2)


def recompressed_joints(names: np.ndarray, begins: np.ndarray, rounds: int) -> np.ndarray:
    """Marks the words at which a symbol starts after so many rounds.

    ``names`` are the words' hashes and ``begins`` marks the first word of each document.
    """
    starts = np.arange(len(names))
    for level in range(rounds):
        side = (names >> np.uint64(level)) & np.uint64(1)
        paired = (side[:-1] == 0) & (side[1:] == 1) & ~begins[starts[1:]]
        names = names.copy()
        names[:-1][paired] = mix(names[:-1][paired] * np.uint64(3) + names[1:][paired])
        kept = np.concatenate([[True], ~paired]) if len(names) else np.empty(0, bool)
        names, starts = names[kept], starts[kept]
    joints = np.zeros(len(begins), bool)
    joints[starts] = True
    return joints


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    n, have = len(x) - width + 1, 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x[: max(n, 0)]


def _windows(found: Words, width: int, keyed: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window inside one document: its first word, its hash, and its key.

    The key names one joint, the words around it, chosen by the window's own words only, so
    equal windows have equal keys. Neighbouring windows mostly share theirs. Without
    ``keyed``, the keys are the hashes.
    """
    names, document = found.hashes(), found.document_of_word()
    if len(names) < width:
        return (np.empty(0, np.int64), *(np.empty(0, np.uint64),) * 2)
    whole = np.flatnonzero(document[: len(names) - width + 1] == document[width - 1 :])
    windows = spans(names, width)[whole]
    if not keyed:
        return whole, windows, windows
    rounds = _rounds(width)
    # one word more than decides on a joint, if there is room: such keys are rarely alike by chance
    context = min((1 << (rounds - 1)) + 1, (width + 1 - (1 << rounds)) // 2)
    begins = np.ones(len(names), bool)
    begins[1:] = document[1:] != document[:-1]
    joints = recompressed_joints(names, begins, rounds)
    around = spans(names, 2 * context)
    around = np.where(joints[context : context + len(around)], around, _NONE)
    keys = _least(around, width - 2 * context + 1)
    return whole, windows, keys[whole] >> _SPARED


def _rows(ids: pa.Array, values: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """One row for each different value of a document."""
    pairs = np.unique(np.rec.fromarrays([at, values.view(np.int64)])) if len(at) else np.rec.fromarrays([at, values.view(np.int64)])
    return pa.RecordBatch.from_arrays([ids.take(pa.array(pairs.f0)), pa.array(pairs.f1)], ["id", "value"])


def _key_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        found = words(part.column(1))
        first, _, keys = _windows(found, width)
        document = found.document_of_word()[first]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (document[1:] != document[:-1])
        yield _rows(part.column(0), keys[new], document[new])


def _listed(values: pa.Array, document: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Marks the values (of documents ``document``) that are in their document's list."""
    lists = values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    salt = lambda rows: mix(rows.astype(np.uint64))
    return np.isin(own ^ salt(document), flat ^ salt(np.repeat(np.arange(len(values)), lists)))


def _window_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        found = words(part.column(1))
        first, windows, keys = _windows(found, width)
        document = found.document_of_word()[first]
        shared = _listed(part.column(2), document, keys)
        yield _rows(part.column(0), windows[shared], document[shared])


def _cut_batches(batches: Iterator[pa.RecordBatch], width: int, spacing: bool) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        found = words(part.column(1))
        n = np.diff(found.first)
        copied = pc.fill_null(part.column(3), False).to_numpy(zero_copy_only=False) & (n >= width)
        gone = np.repeat(copied, n)
        some = np.flatnonzero(part.column(2).is_valid().to_numpy(zero_copy_only=False) & ~copied)
        if len(some):
            own = part.take(pa.array(some))
            inner = words(own.column(1))
            first, windows, _ = _windows(inner, width, keyed=False)
            hit = first[_listed(own.column(2), inner.document_of_word()[first], windows)]
            change = np.zeros(len(inner.starts) + 1, np.int64)
            change[hit] += 1
            change[hit + width] -= 1
            gone[np.isin(found.document_of_word(), some)] = np.cumsum(change)[:-1] > 0
        sums = np.concatenate([[0], np.cumsum(gone)])
        kept = pa.array([text.decode() for text in found.joined(~gone, spacing)], pa.string())
        counts = [pa.array(x.astype(np.int64)) for x in (n, np.diff(sums[found.first]))]
        yield pa.RecordBatch.from_arrays([part.column(0), kept, *counts, *part.columns[4:]], ["doc_id", "text", "n_words", "n_removed", *part.schema.names[4:]])


def _shared_values(rows: DataFrame) -> DataFrame:
    """The values that more than one document has, with the smallest of their documents."""
    return rows.groupBy("value").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most").drop("most")


def _id(documents: DataFrame) -> Column:
    """The doc_id as a long; rows without one come last."""
    return F.coalesce(documents["doc_id"].cast("long"), F.lit(_LAST)).alias("doc_id")


def remove_repeats(documents: DataFrame, width: int = 13, spacing: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_words`` and ``n_removed`` of every document, and its columns ``carry``.

    Words end at ASCII white space. Each word goes that lies in a run of ``width`` words
    which, as a sequence, also occurs in a document with a smaller doc_id; what is removed
    elsewhere makes no difference. Kept words are joined by one space, or keep the white
    space after them with ``spacing``. Null texts have no words, rows without doc_id count
    as the last document, and rows with the same doc_id as one document with several texts.

    ``doc_id`` is an integer. Texts are distributed once, by document; otherwise only
    64-bit values travel: a key for about every fifth word, and the windows around keys
    that different texts share. Of equal texts, only the first one takes part in that, so
    groups of exact copies cost no more than one document. Rows with equal doc_id and text
    get the carried columns of one of them.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(_id(documents), "text")
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    prints = texts.select("doc_id", digest.alias("digest"))
    firsts = prints.groupBy("digest").agg(F.min("doc_id").alias("first"))
    text_id = lambda of: F.shiftrightunsigned(F.xxhash64(of), int(_SPARED)).alias("id")
    keys = texts.select(text_id(digest), "text").mapInArrow(partial(_key_batches, width=width), "id long, value long")
    shared = keys.join(_shared_values(keys).select("value"), "value", "left_semi").groupBy("id").agg(F.collect_set("value").alias("values"))
    candidates = firsts.select(text_id("digest"), F.col("first").alias("doc_id")).join(shared, "id").select("doc_id", "values")
    windows = texts.join(candidates, "doc_id").mapInArrow(partial(_window_batches, width=width), "id long, value long")
    repeated = windows.join(_shared_values(windows), "value").filter("id > least").groupBy(F.col("id").alias("doc_id")).agg(F.collect_set("value").alias("values"))
    copies = prints.join(firsts, "digest").filter("doc_id > first").select("doc_id", "digest").distinct()
    known = texts.join(repeated, "doc_id", "left").join(copies.groupBy("doc_id").agg(F.collect_set("digest").alias("copied")), "doc_id", "left")
    columns = ["doc_id", "text", "values", F.array_contains("copied", digest).alias("copied")]
    schema = "doc_id long, text string, n_words long, n_removed long"
    if carry:
        # joined by document, like the rest, so that texts stay where they are
        own = documents.select(_id(documents), F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"), F.struct(*carry).alias("carried"))
        own = own.groupBy("doc_id", "digest").agg(F.first("carried").alias("carried")).groupBy("doc_id").agg(F.collect_list(F.struct("digest", "carried")).alias("rows"))
        known = known.join(own, "doc_id")
        columns.append(F.filter("rows", lambda row: row["digest"] == digest)[0]["carried"].alias("carried"))
        schema += f", carried {own.schema['rows'].dataType.elementType['carried'].dataType.simpleString()}"
    left = known.select(*columns).mapInArrow(partial(_cut_batches, width=width, spacing=spacing), schema)
    left = left.withColumn("doc_id", F.when(F.col("doc_id") < _LAST, F.col("doc_id")).cast(kind))
    return left.select("doc_id", "text", "n_words", "n_removed", *(F.col("carried")[name].alias(name) for name in carry))
