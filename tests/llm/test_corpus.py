"""Archives, languages, near duplicates and language-model scores over small corpora made up for the tests."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerline.llm.caps import CapFilters, near_vectors
from ledgerline.llm.common import forest
from ledgerline.operators.graph import components
from ledgerline.llm.language import LanguageFilters, grams, identify, label, learn_filters
from ledgerline.llm.maxent import ENDINGS, FREQUENT, WIDTH, Vocabulary, choices, log_chosen, part_scores, score_texts
from ledgerline.llm.simhash import fingerprint, near_duplicates, near_links
from ledgerline.llm.warc import archive_round_trip, record, salvage

DOCS = "doc_id bigint, text string"


def least_reachable(nodes, links) -> dict:
    parent = {n: n for n in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_salvage_finds_later_records():
    import gzip
    from hashlib import sha256

    make = lambda i: record(str(i), f"http://example.com/{i}", sha256(b"page %d" % i).hexdigest(), b"page %d" % i)
    sound = [gzip.compress(make(i)) for i in range(3)]
    spoiled = bytearray(sound[1])  # deliberately damaged
    spoiled[30] ^= 255
    for middle, gaps in ((sound[1], 0), (bytes(spoiled), 1), (make(1), 0), (make(1).replace(b"page 1\r", b"page X\r"), 1), (sound[1][:40], 1)):
        rows = list(salvage(sound[0] + b"\0" + middle + sound[2]))
        assert [r["record_id"] for r in rows if "record_id" in r] == ["0", "1", "2"][:: 1 + gaps]
        lost = [r for r in rows if "problem" in r]
        assert len(lost) == gaps and all((r["start"], r["end"]) == (len(sound[0]) + 1, len(sound[0] + middle) + 1) for r in lost)
    assert not list(salvage(b"")) and len(list(salvage(b"no archive"))) == 1


def test_salvage_within_one_gzip_member():
    import gzip
    from hashlib import sha256

    noise = random.Random(2)
    pages = [noise.randbytes(3000).hex().encode() for _ in range(60)]
    records = [record(str(i), f"http://example.com/{i}", sha256(page).hexdigest(), page) for i, page in enumerate(pages)]
    ids = lambda data: [int(r["record_id"]) for r in salvage(data) if "record_id" in r]
    gaps = lambda data: [(r["start"], r["problem"]) for r in salvage(data) if "problem" in r]
    whole = gzip.compress(b"".join(records))
    wrong = gzip.compress(b"".join([*records[:7], records[7].replace(pages[7], pages[8]), *records[8:]]))  # deliberately wrong page
    cut = whole[: len(whole) // 2]
    last = gzip.compress(record("60", "http://example.com/60", sha256(b"last").hexdigest(), b"last"))
    assert ids(whole) == list(range(60)) and not gaps(whole)
    assert ids(wrong + last) == [i for i in range(61) if i != 7] and gaps(wrong + last) == [(0, "wrong payload digest")]
    assert ids(cut)[:28] == list(range(28)) and gaps(cut) == [(0, "gzip member cut short")]
    spoiled = whole[:-8] + bytes(4) + whole[-4:]  # deliberately wrong checksum
    assert ids(spoiled + last) == list(range(61)) and gaps(spoiled + last) == [(0, "damaged gzip member")]


def test_archives_round_trip(spark):
    long, schema = "é" * 60, "page_id bigint, url string, html string"
    rows = [(3, "u", long), (2, "u\r\nx", long), (5, None, long), (7, "u", "short"), (8, "u", "short"), (9, "u", None)]
    found = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archive_round_trip(spark.createDataFrame(rows, schema)).collect()}
    plain = {i: (5, "response", None) for i in (7, 8)}
    assert found == {2: (120, "response", None), 3: (120, "revisit", 2), 5: (120, "revisit", 2), 9: (0, "response", None)} | plain
    assert archive_round_trip(spark.createDataFrame([], schema)).count() == 0


def test_large_batches_are_labelled_in_little_memory():
    texts = pa.array(["made up words for this test " * 100] * 1500)  # 4 MB
    known = LanguageFilters.build(["en"], [np.unique(grams(texts[:1])[0])])
    tracemalloc.start()
    labelled = [x for part in label(pa.RecordBatch.from_arrays([texts], ["text"]), known, "text", "lang", "score") for x in part["lang"].to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert labelled == ["en"] * 1500
    assert peak < 60e6


def test_languages_are_told_apart(spark):
    random.seed(1)
    syllables = {"en": ["the", "ing", "tion", "and", "er"], "fr": ["eau", "que", "é", "ment", "oi"]}
    text = lambda lang: " ".join("".join(random.choices(syllables[lang], k=3)) for _ in range(30))
    docs = spark.createDataFrame([(text(k), k) for k in ("en", "fr") * 150], "text string, lang string")
    new = spark.createDataFrame([(text("en"), "en"), (text("fr"), "fr"), (None, "und"), ("123 !", "und"), ("", "und")], "text string, lang string")
    filters = learn_filters(docs)
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in identify(new, filters).collect())
    assert {r["lang_pred"] for r in identify(new, learn_filters(new.where("false"))).collect()} == {"und"}


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000), (2000, 2001), (2001, 2002), (2002, 2000)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert len({roots[i] for i in range(301)}) == 1 and len({roots[i] for i in (2000, 2001, 2002)}) == 1
    assert roots[0] != roots[2000] and 1000 not in roots


def test_near_fingerprints_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.common.BLOCK", 16)  # so that groups are cut into blocks
    random.seed(6)
    values = {random.getrandbits(64) for _ in range(200)}
    for base in random.sample(sorted(values), 20):
        values |= {base ^ sum(1 << b for b in random.sample(range(64), k)) for k in (1, 2, 3, 4, 5)}
    hot = random.getrandbits(64)
    values |= {hot ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    found = near_links(spark.createDataFrame([(signed(v),) for v in values], "print bigint")).collect()
    pairs = [(signed(a), signed(b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    nodes = [signed(v) for v in values]
    assert least_reachable(nodes, pairs) == least_reachable(nodes, [tuple(r) for r in found])


def test_near_duplicates(spark):
    assert fingerprint("One TWO  three") == fingerprint("one two three") and fingerprint(None) == fingerprint(" \n") == 0
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(4, text), (2, text + " more"), (9, "something else entirely here"), (7, None), (8, ""), (8, "")]
    found = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect())
    assert found == [(2, 2), (4, 2), (7, 7), (8, 7), (8, 7), (9, 9)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_near_vectors_share_filters_at_any_table_size():
    random = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one, other = unit(random.standard_normal((1000, 64))), random.standard_normal((1000, 64))
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    near = 0.95 * one + math.sqrt(1 - 0.95**2) * other
    for count in (1_000, 50_000, 1_000_000):
        filters = CapFilters(64, count)
        shared = [len(np.intersect1d(a, b)) for a, b in zip(filters.decode(one), filters.decode(near), strict=True)]
        assert np.mean(np.array(shared) == 0) <= 0.002 and np.mean(shared) > 25


def test_near_vectors_equal_comparing_all(spark):
    random = np.random.default_rng(7)
    centres = random.standard_normal((150, 32))
    vectors = np.concatenate([centres, *(centres[:40] + random.standard_normal((40, 32)) * s for s in (0.05, 0.1, 0.2)), centres[:5]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [1.0, None])]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    links = sum(found[i]["n_links"] for i in range(len(vectors)))
    assert all(found[i]["n_links"] < near[i].sum() for i in range(len(vectors)))
    assert links >= 0.95 * (near.sum() - len(vectors)) and all(found[i]["kept"] and not found[i]["n_links"] for i in range(1000, 1004))
    assert len(forest(near)) >= sum(not found[i]["kept"] for i in range(len(vectors)))


def test_scores(spark):
    random.seed(8)
    follow = {w: random.sample(range(50), 3) for w in range(50)}

    def text() -> str:
        out = [random.randrange(50)]
        while len(out) < 80:
            out.append(random.choice(follow[out[-1]]))
        return " ".join(f"W{w}x{w % 7}" for w in out)

    texts = [text() for _ in range(400)] + [None, "unseen words", "\x1c\xa0"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    training = docs.where("doc_id < 300")
    tokens = [[*re.findall("[^\x20\x09-\x0d]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for words in tokens[:300] for w in words)
    total = sum(counts.values())
    found = {r["doc_id"]: r for r in score_texts(docs, training).collect()}
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert abs(found[i]["base_score"] - base) < 1e-6
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
    held = range(300, 400)
    assert sum(found[i]["score"] for i in held) > sum(found[i]["base_score"] for i in held)
    assert all(r["score"] < 0 for r in score_texts(docs, training.where("false")).collect())


def test_context_tells_words_of_one_class_apart(spark):
    random.seed(12)
    # Made-up words with the same ending, so that all begin in one class; each follows its own partner.
    partner = {f"k{i}q": f"z{i}q" for i in range(40)}
    text = lambda: " ".join(f"{k} {partner[k]}" for k in random.choices(list(partner), k=30))
    training = spark.createDataFrame([(i, text()) for i in range(600)], DOCS)
    keys = list(partner)
    right = [(i, f"{k} {partner[k]}") for i, k in enumerate(keys)]
    wrong = [(100 + i, f"{k} {partner[keys[i - 1]]}") for i, k in enumerate(keys)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(right + wrong, DOCS), training).collect()}
    assert sum(found[i]["score"] > found[100 + i]["score"] + 0.5 for i in range(40)) >= 36
    assert sum(found[i]["score"] for i in range(40)) > sum(found[i]["base_score"] for i in range(40))


def test_probabilities_of_all_words_add_up():
    types = 300
    words = np.random.default_rng(3).integers(0, 1 << 63, types).astype(np.uint64)
    depth, splits = 2, WIDTH**2
    tokens = np.random.default_rng(4).integers(0, 9, 1 + FREQUENT + ENDINGS * splits)
    known = Vocabulary(5, depth, words[:0], words[:0].astype(np.int64), np.sort(words[:FREQUENT]), tokens, np.ones_like(tokens))
    groups = np.arange(len(tokens))
    weights = np.random.default_rng(5).standard_normal((known.rows, WIDTH)).astype(np.float32)
    hashes = np.full((3, len(groups)), 12345678901234567, np.uint64)
    likely, bias = np.zeros(len(groups)), known.bias()
    for at, node, chosen, rows in choices(groups, hashes, depth, known.rows):
        likely[at] += log_chosen(part_scores(weights, bias[node], rows), chosen)
    assert abs(np.exp(likely).sum() - 1) < 1e-4
