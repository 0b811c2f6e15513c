"""The trie of conversations: which openings they share, and what sharing them saves.

Turns get numbers that tell different ones apart, and a conversation is a row of such
numbers. In a sorted matrix of these rows the conversations below a node lie side by side:
a node of depth d starts where any of the first d columns changes, so one pass over the
columns finds all nodes, and what a node sums up is a sum over its run of rows.

The sorted rows are dealt to tasks by range. Every task also gets the last row before its
own and the first one after them, so it knows which nodes go on in other tasks; only those
few are put together afterwards. Long conversations are cut into segments, each a row under
what came before it, so that no task needs all of a conversation's columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.texts import mix
from pitlane.session import work_dir

#: Turns in a segment, which is a row of the matrix.
SEGMENT_TURNS = 32

#: About so many segments go to one task.
SHARD_ROWS = 1 << 16

_NODE = (
    "a long, b long, conv_id long, depth long, parent_conv_id long, parent_a long, parent_b long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, first_end long, ends binary, open boolean"
)
_NONE = np.iinfo(np.int64).max
_PAD = np.iinfo(np.int64).min


def identify_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``a`` and ``b`` (which tell different turns apart) and ``n_bytes`` of every turn.

    Null roles and texts count as empty ones; turns without ``conv_id`` belong to no conversation and go.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )


def _segments(turns: DataFrame, length: int) -> DataFrame:
    """Conversations in rows of up to ``length`` turns: ``before`` and ``after`` name all turns up to there."""
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    place = F.count("a").over(order.rowsBetween(Window.unboundedPreceding, 0))
    turn = F.when(F.col("a").isNotNull(), F.struct("place", "a", "b", "n_bytes"))
    rows = turns.withColumn("place", place).groupBy("conv_id", F.floor(F.greatest(F.col("place") - 1, F.lit(0)) / length).alias("segment"))
    rows = rows.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    sequence = Window.partitionBy("conv_id").orderBy("segment")
    earlier = sequence.rowsBetween(Window.unboundedPreceding, -1)
    names = {"a": F.xxhash64("segment", "turns.a"), "b": F.xxhash64("turns.b", "segment")}
    before = [F.coalesce(F.bit_xor(name).over(earlier), F.lit(0).cast("long")).alias(f"before_{key}") for key, name in names.items()]
    rows = rows.select("*", *before, F.lead("segment").over(sequence).isNotNull().alias("more"))
    after = [F.col(f"before_{key}").bitwiseXOR(name).alias(f"after_{key}") for key, name in names.items()]
    ids = F.transform("turns", lambda turn: F.struct(turn["a"].alias("a"), turn["b"].alias("b")))
    return rows.select("segment", "before_a", "before_b", ids.alias("ids"), "more", "conv_id", *after, F.col("turns.n_bytes").alias("sizes"))


_ORDER = ["segment", "before_a", "before_b", "ids", "more", "conv_id"]


class _Matrix:
    """The segments of one shard and its two neighbours' nearest ones, sorted, with a column for each turn."""

    def __init__(self, table: pa.Table):
        ids = table.column("ids").combine_chunks()
        length = np.diff(ids.offsets.to_numpy())
        row = np.repeat(np.arange(len(length)), length)
        column = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        width = int(length.max(initial=0))
        turns = np.full((2 * width, len(length)), _PAD)
        turns[2 * column, row], turns[2 * column + 1, row] = (part.to_numpy() for part in ids.flatten().flatten())
        plain = {name: table.column(name).to_numpy() for name in table.column_names if name not in ("ids", "sizes", "shard")}
        head = [plain["segment"], plain["before_a"], plain["before_b"]]
        order = np.lexsort([plain["conv_id"], plain["more"], *turns[::-1], *head[::-1]])
        self.length, self.turns = length[order], turns[:, order]
        self.plain = {name: values[order] for name, values in plain.items()}
        sizes = np.zeros((width, len(length)), np.int64)
        given = table.column("sizes").combine_chunks()
        count = np.diff(given.offsets.to_numpy())  # the neighbours' rows come without sizes
        row = np.repeat(np.arange(len(count)), count)
        sizes[np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count), row] = given.flatten().to_numpy()
        sizes = sizes[:, order]

        # starts[d]: the row differs from the one before in what leads to depth d
        self.starts = np.ones((width + 1, len(length)), bool)
        self.starts[0, 1:] = np.logical_or.reduce([values[order][1:] != values[order][:-1] for values in head])
        for depth in range(1, width + 1):
            pair = self.turns[2 * depth - 2 : 2 * depth]
            self.starts[depth, 1:] = self.starts[depth - 1, 1:] | (pair[:, 1:] != pair[:, :-1]).any(0)
        self.own = self.plain["own"]
        self.ends = self.own & ~self.plain["more"]
        # a conversation is a leaf unless the next row repeats or continues it
        follows = np.append(self.starts[self.length[:-1], np.arange(1, len(length))], True) if len(length) else np.ones(0, bool)
        self.leaves = (self.ends & follows) + self.plain["later_leaves"]
        # a turn is saved where an earlier row has it too; saved[d] sums from depth d + 1 on
        saved = np.where(self.starts[1:], 0, sizes)
        self.saved = np.cumsum(np.vstack([saved, self.plain["later_saved"][None]])[::-1], 0)[::-1]


def _tails(table: pa.Table) -> pa.Table:
    """What each segment after a conversation's first adds to the nodes that lead to it."""
    m = _Matrix(table)
    rows = np.flatnonzero(m.own & (m.plain["segment"] > 0))
    return pa.table({"conv_id": m.plain["conv_id"][rows], "segment": m.plain["segment"][rows], "saved": m.saved[0][rows], "leaves": m.leaves[rows]})


def _nodes(table: pa.Table, length: int) -> pa.Table:
    """The nodes of one shard. Those that other shards or segments add to are open and have keys ``a`` and ``b``."""
    m = _Matrix(table)
    conv = np.where(m.own, m.plain["conv_id"], _NONE)
    segment = m.plain["segment"]
    keys = np.stack([m.plain["before_a"], m.plain["before_b"]]).astype(np.uint64)
    above = None
    parts = []
    for depth in range(len(m.starts)):
        rows = np.flatnonzero(m.length >= depth)
        if depth:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + m.turns[2 * depth - 2 : 2 * depth].astype(np.uint64))
        if depth == length:
            keys = np.stack([m.plain["after_a"], m.plain["after_b"]]).astype(np.uint64)
        at = np.flatnonzero(m.starts[depth][rows])
        start = rows[at]
        total = lambda values: np.add.reduceat(values[rows].astype(np.int64), at)
        n_convs = total(m.own)
        children = total(m.starts[depth + 1] & (m.length > depth) & m.own) if depth + 1 < len(m.starts) else np.zeros(len(at), np.int64)
        entry = (segment[start] > 0) & (depth == 0)  # belongs to the segment before, which counts all but its children
        is_open = (total(~m.own) > 0) | entry | ((total(m.plain["more"]) > 0) & (depth == length))
        smallest = np.where(entry, _NONE, np.minimum.reduceat(conv[rows], at))
        ending = total(m.ends & (m.length == depth)) * ~entry
        begin = start + ~m.own[start]
        ends = [b",".join(b"%d" % one for one in conv[i : i + n].tolist()) if n else b"" for i, n in zip(begin.tolist(), ending.tolist())]
        ends = [text if kept else hashlib.sha256(text).digest() for text, kept in zip(ends, is_open.tolist())]
        if above is None:
            up = np.full(len(at), -1)
            parent, parent_open, parent_keys = np.full(len(at), _NONE), np.zeros(len(at), bool), np.zeros((2, len(at)), np.int64)
        else:
            up = np.searchsorted(above[0], start, side="right") - 1
            parent, parent_open, parent_keys = above[1][up], above[2][up], above[3][:, up]
        own_keys = keys[:, start].astype(np.int64)
        above = (start, smallest, is_open, own_keys)
        kept = np.flatnonzero(n_convs > 0)
        pick = lambda values: values[kept]
        known = ~parent_open & (parent != _NONE)
        parts.append(pa.table({
            "a": pick(own_keys[0]), "b": pick(own_keys[1]),
            "conv_id": pa.array(pick(smallest), mask=pick(smallest == _NONE)),
            "depth": pick(segment[start] * length + depth),
            "parent_conv_id": pa.array(pick(parent), mask=pick(~known)),
            "parent_a": pa.array(pick(parent_keys[0]), mask=pick(~parent_open)),
            "parent_b": pa.array(pick(parent_keys[1]), mask=pick(~parent_open)),
            "n_convs": pick(n_convs * ~entry), "n_children": pick(children), "n_leaves": pick(total(m.leaves) * ~entry),
            "saved_tokens": pick(total(m.saved[max(depth - 1, 0)]) * ~entry),
            "first_end": pick(np.where(ending > 0, conv[np.minimum(begin, len(conv) - 1)], _NONE)),
            "ends": pa.array([ends[i] for i in kept.tolist()], pa.binary()), "open": pick(is_open),
        }))
    return pa.concat_tables(parts)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open nodes put together from their parts, which come sorted by key and first ending conversation."""
    node: dict | None = None
    digest = None

    def finished() -> pa.RecordBatch:
        node["ends"] = digest.digest()
        return pa.RecordBatch.from_pylist([node], schema)

    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if node is None or (part["a"], part["b"]) != (node["a"], node["b"]):
                if node is not None:
                    yield finished()
                node, digest, any_end = part, hashlib.sha256(part["ends"]), bool(part["ends"])
                continue
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += part[name]
            node["conv_id"] = min((one for one in (node["conv_id"], part["conv_id"]) if one is not None), default=None)
            for name in ("parent_conv_id", "parent_a", "parent_b"):
                node[name] = part[name] if node[name] is None else node[name]
            if part["ends"]:
                digest.update(b"," * any_end + part["ends"])
                any_end = True
    if node is not None:
        yield finished()


def prefix_trie(turns: DataFrame, segment_turns: int = SEGMENT_TURNS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A row for every different opening of conversations, from the empty one (depth 0) on.

    ``turns`` has the columns of ``identify_turns``; a row without ``a`` only says that its
    conversation exists, so that one without turns counts too. Turns go by ``turn``, nulls
    first; repeated ones are turns of their own.

    A node is named by ``conv_id``, the smallest conversation that begins with it, and
    ``depth``. ``n_convs`` conversations begin with it and ``n_children`` nodes continue it.
    At and below it are ``n_leaves`` nodes that nothing continues and ``saved_tokens`` bytes
    of text that a store keeping every node once needn't repeat. ``ends_sha256`` is the
    SHA-256 of the ids of the conversations that end here, ascending and joined by commas.
    No conversations give no rows.
    """
    work_dir(turns.sparkSession)
    rows = _segments(turns, segment_turns).checkpoint()
    shards = rows.repartitionByRange(1 + rows.count() // shard_rows, *_ORDER).withColumn("shard", F.spark_partition_id()).checkpoint()
    order = Window.orderBy("shard")  # a row for each shard
    own = F.struct(*_ORDER)
    edges = shards.groupBy("shard").agg(F.min(own).alias("low"), F.max(own).alias("high"))
    edges = edges.select("shard", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("edges"))
    edges = edges.select("shard", F.explode("edges").alias("edge")).filter("edge IS NOT NULL")
    zero = F.lit(0).cast("long")
    edges = edges.select("edge.*", *[zero.alias(name) for name in ("after_a", "after_b")], F.array().cast("array<long>").alias("sizes"), "shard", F.lit(False).alias("own"))
    # at the end of a full segment the key is what the next one has before it
    whole = F.size("ids") == segment_turns
    edges = edges.withColumn("after_a", F.when(whole, F.col("before_a").bitwiseXOR(F.xxhash64("segment", "ids.a"))).otherwise(0))
    edges = edges.withColumn("after_b", F.when(whole, F.col("before_b").bitwiseXOR(F.xxhash64("ids.b", "segment"))).otherwise(0))
    full = shards.withColumn("own", F.lit(True)).unionByName(edges)

    later = ("later_saved", "later_leaves")
    plain = full.select("*", *[zero.alias(name) for name in later])
    if shards.filter("more").limit(1).count():
        tails = plain.groupBy("shard").applyInArrow(_tails, "conv_id long, segment long, saved long, leaves long")
        rest = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, 0)
        sums = [F.sum(name).over(rest).alias(into) for name, into in zip(("saved", "leaves"), later)]
        tails = tails.select("conv_id", (F.col("segment") - 1).alias("segment"), *sums, F.lit(True).alias("own"))
        plain = full.join(tails, ["conv_id", "segment", "own"], "left").fillna(0, list(later))

    def nodes_of(shard: pa.Table) -> pa.Table:
        return _nodes(shard, segment_turns)

    nodes = plain.groupBy("shard").applyInArrow(nodes_of, _NODE).checkpoint()

    parts = nodes.filter("open").repartition("a", "b").sortWithinPartitions("a", "b", "first_end")
    joined = parts.mapInArrow(_joined, _NODE).checkpoint()
    parents = joined.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("found"))
    found = nodes.filter("NOT open").unionByName(joined).join(parents, ["parent_a", "parent_b"], "left")
    return found.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.lower(F.hex("ends")).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The ``prefix_trie`` of a table of turns with the columns conv_id, turn, role and text."""
    return prefix_trie(identify_turns(conversations))
