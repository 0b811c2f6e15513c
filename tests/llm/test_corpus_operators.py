"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy.

All texts here are made up for the tests; the insults among them only serve to be found.
"""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitlane.llm import (
    decontaminate, hidden_markov, main_text, order_minhash, packing, repeats, sharding, simhash, token_counts, weak_quality,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = "a the of Zoë größer river mill, bridge stone (ñandú) rain 12 x".split()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def some_text(chance, n):
    return "".join(chance.choice(VOCABULARY) + chance.choice([" ", " ", "\n", "\t ", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, shared passages, runs, nulls, repeated ids and a long text."""
    chance = random.Random(5)
    texts = [some_text(chance, chance.choice([0, 1, 2, 12, 13, 14, 60, 200])) for _ in range(60)]
    passage = some_text(chance, 30)
    texts += [texts[6], texts[6], texts[7] + " more", None, None, "", "   \n", "word " * 40, "word " * 55, "a b " * 30]
    texts += [some_text(chance, 20) + passage + some_text(chance, 9) for _ in range(4)] + ["x " * 30_000 + passage]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, texts[40]), (None, texts[6]), (None, passage)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with further columns, one of which clashes with a name that operators use."""
    return spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, lang string, value int").repartition(5)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_repeats_equal_brute_force(documents, rows, nothing):
    last = 2**63
    split = [(last if i is None else i, SPACED.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, last), i)
    expected = []
    for i, words in split:
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone[k : k + 13] = True
        kept = " ".join(word for word, cut in zip(words, gone) if not cut)
        expected.append((i, len(words), int(gone.sum()), kept))
    found = repeats.remove_repeats(documents, carry=("lang",)).collect()
    assert sorted((last if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == sorted(expected)
    assert {r.lang for r in found} == {"en"}
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("width", [3, 5, 20])
def test_every_window_has_a_key_of_its_own_words(width):
    import pyarrow as pa

    from pitlane.llm.texts import words

    chance = random.Random(width)
    passage = [chance.choice("abcdef") for _ in range(60)]
    keys = {}
    for around in range(40):
        text = " ".join([chance.choice("abcxyz") for _ in range(around)] + passage + [chance.choice("abcxyz") for _ in range(9)])
        _, windows, own = repeats._windows(words(pa.array([text])), width)
        for window, key in zip(windows.tolist(), own.tolist()):
            assert keys.setdefault(window, key) == key


def test_benchmark_matches_equal_brute_force(spark, documents, rows, nothing, monkeypatch):
    chance = random.Random(9)
    long = next(t for _, t in rows if t and len(t) > 1000 and len(t) < 5000)
    items = [(1, long[100:400]), (2, "The River"), (3, None), (4, ""), (5, "!!"), (6, rows[6][1]), (7, some_text(chance, 40)), (7, "word " * 12), (None, "rain 12 x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = LETTERS.findall(lower(text or ""))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add("" if item is None else str(item))
    expected = []
    for i, text in rows:
        words, hit, found = LETTERS.findall(lower(text or "")), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    found |= own
                    hit |= set(range(k, k + size))
        expected.append((str(i), len(words), len(hit), sorted(found)))
    for limit in (decontaminate.BLOCK_BYTES, 300):  # at once, and in blocks
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", limit)
        result = decontaminate.benchmark_matches(documents, benchmark, carry=("lang",)).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, sorted({m.item_id for m in r.matches})) for r in result) == sorted(expected)
    assert decontaminate.benchmark_matches(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.benchmark_matches(nothing, benchmark).count() == 0


def test_simhash_groups_equal_brute_force(documents, rows, nothing):
    def fingerprint(text):
        words = SPACED.findall(lower(text or ""))
        values = [xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in values) > len(values)) if values else 0

    prints = [fingerprint(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            root[find(a)] = find(b)
    smallest = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            smallest[find(k)] = min(smallest.get(find(k), i), i)
    expected = sorted((str(i), f"{prints[k]:016x}", str(smallest.get(find(k)))) for k, (i, _) in enumerate(rows))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in simhash.near_duplicates(documents).collect()) == expected
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_all_close_fingerprints(spark, max_bits):
    chance = random.Random(3)
    base = [chance.getrandbits(64) for _ in range(12)]
    values = {x ^ sum(1 << chance.randrange(64) for _ in range(chance.randrange(4))) for x in base for _ in range(25)}
    signed = [(x & (2**64 - 1)) - 2**64 * (x >> 63 & 1) for x in values]
    links = simhash.close_pairs(spark.createDataFrame([(x,) for x in signed], "simhash long"), max_bits).collect()
    group = {x: {x} for x in signed}

    def join(a, b):
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]

    for link in links:
        assert ((link.a ^ link.b) & (2**64 - 1)).bit_count() <= max_bits
        join(link.a, link.b)
    for a, b in combinations(signed, 2):
        assert ((a ^ b) & (2**64 - 1)).bit_count() > max_bits or group[a] is group[b]


def fewest(lengths, capacity):
    best = [len(lengths)]

    def place(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(lengths):
            best[0] = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[k]:
                left = list(rooms)
                left.remove(room)
                place(k + 1, [*left, room - lengths[k]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best[0]


def test_packing_needs_as_few_sequences_as_possible():
    chance = random.Random(2)
    for _ in range(150):
        capacity = chance.randrange(5, 40)
        lengths = [chance.randrange(1, capacity + 1) for _ in range(chance.randrange(1, 9))]
        patterns = packing.pack_lengths(dict(Counter(lengths)), capacity)
        packed = Counter()
        for n, pieces in patterns:
            assert sum(length * each for length, each in pieces) <= capacity
            packed.update({length: n * each for length, each in pieces})
        assert packed == Counter(lengths)
        assert sum(n for n, _ in patterns) <= fewest(lengths, capacity) + (len(lengths) > 7)


def test_packed_documents_round_trip(documents, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    expected = []
    for i, text in rows:
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            own = np.array(ids[at : at + 64], "<u4")
            expected.append((str(i), piece, at, len(own), zlib.crc32(own.tobytes())))
    found = packing.pack_documents(documents, path, capacity=64).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    end = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64
    assert packing.pack_documents(nothing, path).count() == 0


def test_shards_only_give_to_a_new_shard(spark, documents, nothing):
    records = spark.range(4000).withColumnRenamed("id", "key").withColumn("shard", F.lit("clash"))
    found = sharding.assign_shards(records, "key", [1, 1, 2], grown=[1, 1, 2, 1]).collect()
    counts = Counter(r.shard for r in found)
    assert abs(counts[2] / 4000 - 0.5) < 0.04 and abs(counts[0] / 4000 - 0.25) < 0.04
    assert {r.grown_shard for r in found if r.grown_shard != r.shard} == {3}
    for shard, n in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    assert sharding.assign_shards(documents, "doc_id", [1.0] * 3).count() == documents.count()
    assert sharding.assign_shards(nothing, "doc_id", [1.0] * 3).count() == 0


def test_order_minhash_follows_edits(spark, documents):
    chance = random.Random(8)
    words = [f"w{chance.randrange(5000)}" for _ in range(600)]
    swapped = words[300:] + words[:300]
    pairs = {"same": words, "few edits": [w if k % 100 else "new" for k, w in enumerate(words)], "half": words[:300] + [f"v{k}" for k in range(300)], "none": [f"u{k}" for k in range(600)]}
    rows = spark.createDataFrame([(name, " ".join(words), " ".join(other)) for name, other in pairs.items()], "name string, a string, b string")
    rows = order_minhash.with_fingerprint(order_minhash.with_fingerprint(rows, "a", "fa"), "b", "fb")
    near = {r["name"]: r.near for r in rows.select("name", order_minhash.likeness("fa", "fb").alias("near")).collect()}
    assert near["same"] == 1 and near["few edits"] > near["half"] > near["none"] == 0
    order = spark.createDataFrame([(" ".join(words), " ".join(swapped))], "a string, b string")
    order = order_minhash.with_fingerprint(order_minhash.with_fingerprint(order, "a", "fa"), "b", "fb")
    assert order.select(order_minhash.likeness("fa", "fb")).first()[0] < 0.95  # same words in another order
    marked = order_minhash.with_fingerprint(documents, "text", "print").select("text", order_minhash.as_text("print").alias("p")).collect()
    by_text = {}
    for r in marked:
        assert by_text.setdefault(r.text or "", r.p) == r.p


def test_forward_recursion_and_expected_counts_equal_enumeration():
    chance = np.random.default_rng(4)
    normal = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = hidden_markov.Model(normal(chance.random(2)), normal(chance.random((2, 2))), normal(chance.random((2, 5))).T)
    sequences = [[0, 1, 4], [3], [2, 2, 1, 0, 4]]
    symbols, first = np.concatenate(sequences), np.array([0, 3, 4, 9])
    starts, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2))
    for sequence, found in zip(sequences, hidden_markov.log_likelihoods(symbols, first, model)):
        paths = {}
        for path in np.ndindex(*(2,) * len(sequence)):
            p = model.start[path[0]] * np.prod([model.emits[s, z] for s, z in zip(sequence, path)])
            paths[path] = p * np.prod([model.moves[a, b] for a, b in zip(path, path[1:])])
        total = sum(paths.values())
        assert np.isclose(np.log(total), found)
        for path, p in paths.items():
            starts[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
            for s, z in zip(sequence, path):
                emits[s, z] += p / total
    for expected, found in zip((starts, moves, emits), hidden_markov.expected_counts(symbols, first, model)):
        assert np.allclose(expected, found)


def test_language_model_beats_word_counts_on_new_texts(spark, documents, rows, nothing):
    chance = random.Random(1)
    tongues = [[f"{letter}{k}" for k in range(60)] for letter in "pqr"]
    texts = [(k, " ".join(chance.choice(tongues[k % 3]) for _ in range(50))) for k in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = hidden_markov.score_documents(table.filter("doc_id >= 500"), table.filter("doc_id < 500"), states=4).collect()
    assert sum(r.score > r.base_score for r in found) >= 95
    counts = Counter()
    for _, text in rows:
        counts.update([*SPACED.findall(lower(text or "")), None])
    total = sum(counts.values())
    scores = hidden_markov.score_documents(documents, documents).collect()
    expected = sorted(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*SPACED.findall(lower(t or "")), None]) for _, t in rows)
    assert np.allclose(sorted(r.base_score for r in scores), expected) and {r.train_tokens for r in scores} == {total}
    assert hidden_markov.score_documents(nothing, nothing).count() == 0
    assert hidden_markov.score_documents(documents, nothing).filter("n_known > 0").count() == 0


def test_training_goes_on_over_all_documents_until_it_settles(spark):
    chance = random.Random(2)
    tongues = [[f"{letter}{k}" for k in range(200)] for letter in "pqrs"]
    texts = [" ".join(word for _ in range(20) for word in chance.choices(chance.choice(tongues), k=10)) for _ in range(1000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = hidden_markov.build_vocabulary(hidden_markov.count_words(table))
    model = hidden_markov.train(table, vocabulary, states=4, sample=3)
    hashes, endings, first = hidden_markov._tokens(table.toArrow().column("text").combine_chunks())
    symbols = hidden_markov._symbols(hashes, endings, vocabulary)[0]
    further = hidden_markov._fitted(*hidden_markov.expected_counts(symbols, first, model)[:3])
    before, after = (hidden_markov.log_likelihoods(symbols, first, x).sum() / len(symbols) for x in (model, further))
    assert after - before < 0.001


def test_quality_scores_on_held_out_documents(spark, documents, nothing):
    chance = random.Random(6)
    nouns = [f"{a}{b}{c}" for a in "brmst" for b in ("ive", "oa", "ai") for c in ("r", "n", "ling", "t")]

    def text(kind):
        words = [chance.choice(["the", "of", "and", *nouns]) for _ in range(chance.randrange(50, 200))]
        if kind == "abuse":
            words[3], words[20], words[30] = "idiot", chance.choice(["scum", "loser"]), "pathetic"
        if kind == "junk":
            words = chance.choice([[w.upper() + "!!" for w in words], [x for w in words for x in (w, "|")], [w for w in words[:9] for _ in range(20)]])
        return " ".join(words)

    kinds = [chance.choice(["good", "good", "good", "junk", "abuse"]) for _ in range(900)]
    table = spark.createDataFrame([(k, text(kind)) for k, kind in enumerate(kinds)], "doc_id long, text string")
    trained = spark.sparkContext.broadcast(weak_quality.train_scorers(table.filter("doc_id < 600"), sample=400))
    import pyarrow as pa

    new = table.filter("doc_id >= 600").toArrow().combine_chunks().to_batches()
    right = sum(
        (kinds[r["doc_id"]] == "good") == (r["junk_score"] <= 0 and r["abuse_score"] <= 0)
        for r in pa.Table.from_batches(weak_quality._score_batches(iter(new), trained, ())).to_pylist()
    )
    assert right >= 285
    assert weak_quality.score_quality(documents, carry=("text", "lang")).count() == documents.count()
    assert weak_quality.score_quality(nothing).count() == 0


def test_abuse_is_found_in_each_language_without_labels(spark):
    chance = random.Random(4)
    frequent = {"en": "the of and", "de": "der und die", "fr": "les des une", "es": "los las una"}
    insults = {"en": "idiot scum pathetic", "de": "Dummkopf Abschaum erbärmlich", "fr": "abruti connard minable", "es": "estúpido escoria asqueroso"}

    def text(language, abusive):
        nouns = [f"{language}{k}" for k in range(80)]
        words = [chance.choice([*frequent[language].split(), *nouns]) if k % 3 else chance.choice(frequent[language].split()) for k in range(60)]
        return " ".join(words + insults[language].split() * abusive)

    kinds = [(chance.choice(list(frequent)), chance.random() < 0.2) for _ in range(800)]
    table = spark.createDataFrame([(k, text(*kind)) for k, kind in enumerate(kinds)], "doc_id long, text string")
    kept = {r.doc_id: r.keep for r in weak_quality.score_quality(table).collect()}
    for language in frequent:
        own = [kept[k] != abusive for k, (other, abusive) in enumerate(kinds) if other == language]
        assert sum(own) >= 0.98 * len(own)


def test_token_counts_follow_edits_exactly(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counter, chance = token_counts.TokenCounter(path), random.Random(3)
    signs = "ab \n  é'.1 　\x1c"
    some = lambda n: "".join(chance.choice(signs) for _ in range(n))
    for _ in range(300):
        text = some(chance.randrange(300))
        counted = token_counts.CountedText(text, counter)
        for _ in range(4):
            at, removed, inserted = chance.randrange(len(text) + 1), chance.choice([0, 1, 5, 60]), some(chance.choice([0, 1, 9]))
            text = text[:at] + inserted + text[at + removed :]
            counted.replace(at, removed, inserted)
            assert counted.text == text and counted.n_tokens == len(counter.encode(text))
    edited = documents.selectExpr("doc_id", "text", "array(named_struct('at', 1, 'removed', 2, 'inserted', 'x'), null) edits")
    assert token_counts.count_edited(edited, path).count() == documents.count()
    assert token_counts.count_edited(documents.selectExpr("doc_id", "text", "cast(null as array<struct<at:int,removed:int,inserted:string>>) edits"), path).filter("encoded_chars > 0").count() == 0


def test_main_text_of_a_layout_that_is_not_among_the_labelled_pages(spark):
    page = """<body><div class="wrapper"><div class="page-header"><a href="/">Site</a></div><div class="left-column"><p>About us. We write about bikes.</p></div>
    <div class="main-column"><h1>Bikes &amp; more</h1><div><p>First   para with <a href="x">a link</a> and <b>bold</b>.<p>Second one &lt;ok&gt;<div class="comments-area">
    <h3>3 thoughts</h3><p>Nice bike! I have had one like that for years.</p></div></div></div><form><input name=q><button>Search</button></form></div></body>"""
    pages = [(1, "u", page), (2, "u", None), (3, None, ""), (None, "u", "plain text, no tags at all"), (4, "u", "<a <b <!-- x"), (5, "u", "<div>" * 3000)]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "Bikes & more\nFirst para with a link and bold.\nSecond one <ok>"
    assert texts[2] == texts[3] == "" and texts[None] == "plain text, no tags at all"
    assert all(r.n_chars == len(r.text) for r in found)


def test_main_text_of_a_page_that_leaves_out_the_end_of_its_head():
    model, body = main_text.train(), '<div class="post"><h1>Bikes</h1><p>A first paragraph about bikes and roads.</p></div>'
    head = "<!doctype html><html><head><meta charset=utf-8><title>Site</title><style>p {}</style><template><p>Not shown</p></template>"
    expected = "Bikes\nA first paragraph about bikes and roads."
    for page in (f"{head}</head><body>{body}</body></html>", f"{head}<body>{body}</body></html>", f"{head}\n{body}"):
        assert main_text.main_text(page, model) == expected
    assert main_text.main_text(f"{head}Plain text <b>without</b> a tag.", model) == "Plain text without a tag."


def test_main_text_keeps_linked_text_and_whole_lines():
    model = main_text.train()
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
    first, last = "The council met on Monday and agreed to repair the old bridge before the winter.", "Nobody could say how long the work would take, or who would pay."
    inside = {
        '<p>Press <svg><g><text>no</text></g></svg> to <script>x</script>start <button>Go</button>now, <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p>': ["Press to start now, x=1."],
        "<p>Press <button>to <svg/> start.</p>": ["Press to start."],
        '<p><a href="/x">The full report can be read in the archive of the board.</a></p>': ["The full report can be read in the archive of the board."],
        '<h2>Sources</h2><ul><li><a href="/a">Water board, yearly report</a></li><li><a href="/b">Town archive, old maps</a></li></ul>': [
            "Sources", "Water board, yearly report", "Town archive, old maps",
        ],
        f'<div class="related"><h4>Related</h4>{menu}</div>': [],
        f"<nav>{menu}</nav>": [],
    }
    for piece, lines in inside.items():
        article = f"<h1>Bridge</h1><p>{first}</p>{piece}<p>{last}</p>"
        expected = "\n".join(["Bridge", first, *lines, last])
        assert main_text.main_text(f"<body><nav>{menu}</nav><article>{article}</article><footer>{menu}</footer></body>", model) == expected
        assert main_text.main_text(f'<body><div class="menu">{menu}</div><div class="content">{article}</div></body>', model) == expected
    plain = f"<h1>Bridge</h1><p>{first}</p><p>{last}</p>"
    for page in (f"<div>{menu}</div>{plain}<div>{menu}</div>", f"<table><tr><td>{menu}</td><td>{plain}</td></tr></table>"):
        assert main_text.main_text(f"<body>{page}</body>", model) == "\n".join(["Bridge", first, last])


def test_marginals_equal_enumeration():
    model = main_text.train()
    elements, _ = main_text.parse("<div class='post'><p>Some words in a paragraph.</p><ul><li><a>link</a></li></ul></div>")
    chance = main_text.content_marginals(elements, model)
    own = [np.exp(sum(model.signs.get(sign, 0.0) for sign in main_text._signs(element))) for element in elements]
    sums, total = np.zeros(len(elements)), 0.0
    for labels in np.ndindex(*(2,) * len(elements)):
        p = np.exp(model.root * labels[0])
        for k, label in enumerate(labels):
            p *= own[k] if label else 1
            if k:
                p *= model.child_of[main_text._link(elements, k)][labels[elements[k].parent]][label]
        total += p
        sums += p * np.array(labels)
    assert np.allclose(sums / total, chance)


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, small_root):
    import corpus_pipeline

    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{small_root}/labels.parquet").collect()}
    kept = corpus_pipeline.keep_good_documents(spark, documents, small_root)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    clean = [i for i, (quality, toxic) in labels.items() if quality == 1 and toxic == 0]
    assert sum(i in ids for i in clean) >= 0.98 * len(clean)
    packed = corpus_pipeline.run(spark, small_root)
    assert packed.select("doc_id").distinct().count() > 0.5 * documents.count()
