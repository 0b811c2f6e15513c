"""Near-duplicate documents by SimHash: close fingerprints share blocks of their bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitlane.llm.components import connected_components
from pitlane.llm.texts import slices, words
from pitlane.session import work_dir

BITS = 64


def simhashes(texts: pa.Array, shingle: int = 3, seed: int = 42) -> np.ndarray:
    """Signed 64-bit SimHashes of texts.

    Words end at ASCII white space, A-Z count as a-z. Each run of ``shingle`` words,
    joined by one space, gives an XXH64 value, repeats included; a text with fewer words
    is one run. A bit of the fingerprint is set if it is set in over half the values. A
    text without words, or null, gets 0.
    """
    found = words(texts, lower=True)
    text = b" ".join(x for x in found.joined() if x)
    length = found.ends - found.starts
    ends = np.cumsum(length + 1) - 1
    starts = ends - length
    document = found.document_of_word()
    place = np.arange(len(length))
    last = found.first[document + 1] - 1
    run = (place + shingle - 1 <= last) | (place == found.first[document])
    until = ends[np.minimum(place + shingle - 1, last)[run]].tolist()
    values = np.fromiter((xxh64_intdigest(text[a:b], seed) for a, b in zip(starts[run].tolist(), until)), np.uint64, len(until))
    out = np.zeros(len(texts), np.uint64)
    runs = np.bincount(document[run], minlength=len(texts))
    some = np.flatnonzero(runs)
    if len(some):
        bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, np.concatenate([[0], np.cumsum(runs[some])[:-1]]), axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > runs[some][:, None], axis=1).view(">u8").ravel()
    return out.view(np.int64)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int, seed: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=1 << 20):
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(simhashes(part.column(1), shingle, seed))], ["doc_id", "simhash"])


def fingerprint_documents(documents: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``simhash`` (long) of every row of ``documents`` (doc_id, text)."""
    rows = documents.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, simhash long"
    return rows.mapInArrow(partial(_fingerprint_batches, shingle=shingle, seed=seed), schema)


def _block_masks(blocks: int, shared: int) -> list[int]:
    """Signed bit masks that cover each choice of ``shared`` out of ``blocks`` equal blocks."""
    cuts = [round(BITS * k / blocks) for k in range(blocks + 1)]
    single = [((1 << cuts[k + 1]) - (1 << cuts[k])) for k in range(blocks)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    return [signed(sum(chosen)) for chosen in combinations(single, shared)]


def close_pairs(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join every two distinct fingerprints differing in few bits.

    ``fingerprints`` has a long column ``simhash``. Cut into ``max_bits + 3`` blocks, two
    fingerprints within ``max_bits`` share at least three whole blocks, so only those that
    meet another one on three blocks go on. A group on a block can hold any number of
    fingerprints, so its pairs are never written out: fingerprints up to two bits apart
    have a value between them that is at most one bit from each, each fingerprint names
    its 65 such values, and those that name the same one (65 at most) are linked to the
    smallest of them, after their distance is verified. Chains of these links connect
    whatever is connected by distances up to ``max_bits``.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    own = fingerprints.select("simhash").dropna().distinct()
    masks = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("bits")) for k, mask in enumerate(_block_masks(max_bits + 3, 3))))
    blocks = own.select("simhash", F.explode(masks).alias("block"))
    met = blocks.groupBy("block").agg(F.min("simhash").alias("least"), F.max("simhash").alias("most")).filter("least <> most")
    candidates = blocks.join(met.select("block"), "block", "left_semi").select("simhash").distinct()
    flips = [1 << k if k < BITS - 1 else -(1 << k) for k in range(BITS)]
    between = F.array(F.col("simhash"), *(F.col("simhash").bitwiseXOR(F.lit(flip)) for flip in flips))
    meeting = candidates.select("simhash", F.explode(between).alias("middle")).groupBy("middle").agg(F.collect_set("simhash").alias("near"))
    # all of a meeting are up to two bits apart; for a distance of one, its middle is the hub
    hub = F.array_min("near") if max_bits == 2 else F.when(F.array_contains("near", F.col("middle")), F.col("middle"))
    links = meeting.filter(F.size("near") > 1).select(hub.alias("a"), F.explode("near").alias("b"))
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)).distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their SimHashes differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest doc_id that links reach, the document's own included.
    Equal fingerprints are merged before anything is linked, so thousands of copies cost
    one fingerprint. Documents without words have fingerprint 0 and are linked like any
    other; a row without doc_id is kept and never names a component; repeated rows stay.
    """
    work_dir(documents.sparkSession)
    marked = fingerprint_documents(documents, shingle, seed).checkpoint()
    classes = marked.groupBy("simhash").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(close_pairs(classes, max_bits)).withColumnRenamed("node", "simhash")
    joined = classes.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    components = joined.join(smallest, "root").select("simhash", "component_id")
    return marked.join(components, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
