"""How far the word use of a language's sources differs, and which terms a source overuses.

For every source and count, a bitmap marks the terms that the source uses that often. The
AND of two bitmaps tells how many terms stand in one joint cell (used i times here and j
times there), and a cell's terms all add the same to the divergence. Terms that one of two
sources lacks need no bitmaps: they are what its cells leave over of the other's counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.texts import mix, slices, words
from pitlane.session import work_dir

#: Bytes of letters: a-z and all that is not ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000

#: About so many counts go into one slab, the terms whose bitmaps one task compares.
SLAB_ROWS = 1 << 17

#: The same result as ``source_divergence`` gives for documents with the columns lang, source and text.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3),
vocabulary AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT g.lang, g.source, coalesce(sum(n), 0)::HUGEINT AS total
  FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source GROUP BY ALL),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n, 1 + (1000000000::HUGEINT * (coalesce(n, 0) + 1)) // (total + v) AS p
  FROM groups g JOIN vocabulary USING (lang) JOIN kept k USING (lang)
  LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
whole AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n)::HUGEINT + 1)) // ((SELECT sum(total) FROM groups g WHERE g.lang = c.lang) + any_value(v)) AS q
  FROM counts c JOIN vocabulary USING (lang) GROUP BY lang, term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT s.lang, s.source, o.source AS item, sum((s.p - o.p) * (s.p - o.p) // o.p) AS value
    FROM shares s JOIN shares o ON s.lang = o.lang AND s.term = o.term AND s.source <> o.source GROUP BY ALL
  ) f ON f.lang = a.lang AND f.source = a.source AND f.item = b.source),
terms AS (SELECT lang, source, term AS item, (p - q) * (p - q) // q AS value FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q),
parts AS (SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL SELECT lang, source, 'term', item, value FROM terms)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term stands in the documents of each (lang, source), and in how many of them."""
    for part in slices(batches, limit=8 << 20):
        found = words(part.column(part.schema.get_field_index("text")), LETTERS, lower=True)
        if not len(found.starts):
            continue
        lang, source = (part.column(part.schema.get_field_index(name)) for name in ("lang", "source"))
        codes = [pc.dictionary_encode(column).indices.to_numpy(zero_copy_only=False).astype(np.uint64) for column in (lang, source)]
        document = found.document_of_word()
        key = mix(found.hashes() + mix(codes[0] << np.uint64(32) | codes[1])[document])
        order = np.argsort(key, kind="stable")  # documents stay in order within a term
        key, document = key[order], document[order]
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        other = new | np.append(True, document[1:] != document[:-1])
        counts = np.diff(np.append(first, len(key)))
        starts, ends = found.starts[order[first]], found.ends[order[first]]
        offsets = np.append(0, np.cumsum(ends - starts))
        data = found.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
        terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
        holder = pa.array(document[first])
        columns = [lang.take(holder), source.take(holder), terms, pa.array(counts), pa.array(np.add.reduceat(other.astype(np.int64), first))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (count + 1) / (total + terms))``, exact for counts of any size."""
    wide = "decimal(20,0)"
    part = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast(wide), (total + terms).cast(wide))
    return F.lit(1).cast("long") + part


def _excess(p: Column, q: Column) -> Column:
    """``floor((p - q)^2 / q)``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _joint_cells(slab: pa.Table) -> pa.Table:
    """What terms that both of two sources use add to their divergence, beyond what either alone tells.

    A row of ``slab`` is a term that a source uses: its share ``p`` and ``rare``, the source's
    share of terms that it doesn't use. Terms are laid out by frequency, so a 64-bit word of
    the bitmaps holds terms of similar counts, and few of a source's bitmaps have bits in it.
    """
    encoded = slab.column("source").combine_chunks().dictionary_encode()
    source = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    term, total, p, rare = (slab.column(name).to_numpy() for name in ("term_id", "total", "p", "rare"))
    names, place = np.unique(term, return_inverse=True)
    totals = np.zeros(len(names), np.int64)
    totals[place] = total
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(-totals, kind="stable")] = np.arange(len(names))
    bit = rank[place]
    absent = np.zeros(len(encoded.dictionary), np.int64)
    absent[source] = rare
    order = np.lexsort((p, source, bit >> 6))
    word, source, p, bit = (bit >> 6)[order], source[order], p[order], np.uint64(1) << (bit[order] & 63).astype(np.uint64)
    first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (source[1:] != source[:-1]) | (p[1:] != p[:-1])))
    bitmap, word, source, p = np.bitwise_or.reduceat(bit, first), word[first], source[first], p[first]
    excess = lambda own, other: (own - other) ** 2 // other
    sums = np.zeros((len(absent), len(absent)), np.int64)
    limits = np.searchsorted(word, np.arange(word[-1] + 2))
    for start, stop in zip(limits[:-1], limits[1:]):
        shared = bitmap[start:stop, None] & bitmap[None, start:stop]
        a, b = np.nonzero(shared)
        cells = np.bitwise_count(shared[a, b]).astype(np.int64)
        a, b = a + start, b + start
        own, other, own_absent, other_absent = p[a], p[b], absent[source[a]], absent[source[b]]
        value = excess(own, other) - excess(own, other_absent) - excess(own_absent, other) + excess(own_absent, other_absent)
        np.add.at(sums, (source[a], source[b]), cells * value)
    a, b = np.nonzero(~np.eye(len(absent), dtype=bool))
    take = lambda at: encoded.dictionary.take(pa.array(at))
    lang = slab.column("lang").combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    return pa.table({"lang": lang, "source": take(a), "item": take(b), "value": sums[a, b]})


def source_divergence(documents: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: who differs from whom, and by which terms.

    Terms are runs of letters with A-Z as a-z; a language keeps those that stand in at least
    ``min_documents`` of its documents. A share is a term's smoothed part of all kept terms,
    in billionths, and the excess of a share p over q is ``(p - q)^2 / q``, all in whole numbers.
    ``pair`` rows give each other source of the language and the excess summed over all kept
    terms; ``term`` rows the ``top`` terms that a source uses more than its language does.
    Ranks go by value, then by item.

    Null texts, languages and sources count as empty ones. Sources without any kept term have
    their rows too, repeated rows count as often as they stand there, and no documents give no rows.
    """
    work_dir(documents.sparkSession)
    texts = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    found = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    # a term has one row for each source here, however often it stands in the texts
    term = Window.partitionBy("lang", "term")
    counts = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("total"), F.sum("documents").over(term).alias("documents"),
        (F.row_number().over(term.orderBy("source")) == 1).alias("leads"),
    )
    counts = counts.filter(F.col("documents") >= min_documents).drop("documents").checkpoint()

    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("own"), F.count_if("leads").alias("leads"), F.count("*").alias("rows"))
    languages = sizes.groupBy("lang").agg(F.sum("own").alias("all"), F.sum("leads").alias("terms"), F.sum("rows").alias("rows"))
    sources = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
    sources = sources.join(sizes.select("lang", "source", "own"), ["lang", "source"], "left").join(languages, "lang", "left")
    nothing = F.lit(0).cast("long")
    sources = sources.fillna(0, ["own", "all", "terms", "rows"])
    rare = F.when(F.col("terms") > 0, _share(nothing, F.col("own"), F.col("terms"))).otherwise(1)
    sources = sources.withColumn("rare", rare).checkpoint()

    used = counts.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("own"), F.col("terms")))
    name = F.xxhash64("term")
    slabs = used.select("lang", "source", name.alias("term_id"), "total", "p", "rare", F.pmod(name, 1 + F.floor(F.col("rows") / SLAB_ROWS)).alias("slab"))
    joint = slabs.groupBy("lang", "slab").applyInArrow(_joint_cells, "lang string, source string, item string, value long")

    # what either source's counts add on their own, as if the other one used none of the terms
    levels = used.groupBy("lang", "source", "p").agg(F.count("*").alias("cells"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("rare").alias("other"))
    alone = levels.join(other, "lang").join(sources.select("lang", "source", "rare"), ["lang", "source"]).filter("source <> item")
    base = _excess(F.col("rare"), F.col("other"))
    forth = alone.select("lang", "source", "item", (F.col("cells") * (_excess(F.col("p"), F.col("other")) - base)).alias("value"))
    back = alone.select(
        "lang", F.col("item").alias("source"), F.col("source").alias("item"),
        (F.col("cells") * (_excess(F.col("other"), F.col("p")) - _excess(F.col("other"), F.col("rare")))).alias("value"),
    )
    none = sources.select("lang", "source", "rare", "terms").join(other, "lang").filter("source <> item")
    none = none.select("lang", "source", "item", (F.col("terms") * base).alias("value"))
    pairs = joint.unionByName(forth).unionByName(back).unionByName(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    p, q = F.col("p"), _share(F.col("total"), F.col("all"), F.col("terms"))
    terms = used.withColumn("q", q).filter(p > F.col("q")).select("lang", "source", F.col("term").alias("item"), _excess(p, F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").filter(F.col("rank") <= top))
