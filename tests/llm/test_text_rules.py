"""Repetition rules, mixing and pieces, against plain Python over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from ledgerline.llm.mixing import plan_mix
from ledgerline.llm.pieces import CharacterMap, PieceCoder, digest_documents, encode_documents
from ledgerline.llm.queries import piece_model
from ledgerline.llm.repetition import COUNTS, measure, repetition_rules

WORD = "[^\x20\x09-\x0d]+"
DOCS = "doc_id bigint, source string, text string, _key string"


def repeats(text: str | None, least: int) -> list[int]:
    text = text or ""
    words = re.findall(WORD, text)
    n, longest = len(words), [0] * len(words)
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and i + k < n and j + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    covered = lambda size: len({p for i in range(n) if longest[i] >= size for p in range(i, i + longest[i])})
    return [n, sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), covered(8), covered(least), max(longest, default=0)]


def test_repeats_equal_comparing_all_positions():
    random.seed(1)
    parts = ["a ", "b ", "ç ", "\n", "c d e f g h i j k ", "#", "\r\n"]
    texts = [None, "", " \n\n", "a " * 30, "é\né\n é\n", "x y\nx y\nz\x0b\x1f w"]
    texts += ["".join(random.choices(parts, k=random.randint(0, 80))) for _ in range(80)]
    found = measure(pa.array(texts, pa.string()), 5)
    for i, text in enumerate(texts):
        assert [int(found[c][i]) for c in COUNTS] == repeats(text, 5)


def test_rules_keep_every_row_and_ignore_clashing_columns(spark):
    clean = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "s", clean, "x"), (1, "s", clean, "x"), (None, None, None, None), (2, "s", "", "y"), (3, "s", "buy it now " * 30, "z"), (4, "s", "word " * 200_000, "z")]
    found = {(r["doc_id"], r["kept"]) for r in repetition_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {(1, True), (None, False), (2, False), (3, False), (4, False)}
    assert repetition_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_meets_targets(spark):
    random.seed(2)
    rows = [(i, random.choice(["a"] * 6 + ["b", "c", None]), "w " * random.randint(1, 90), "") for i in range(3000)] + [(9000, "a", None, ""), (9001, "a", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = plan_mix(docs).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, plan_mix(docs.repartition(5)).collect()))
    source, taken, size, target = {r[0]: r[1] for r in rows}, {}, {}, {}
    for r in found:
        name = source[r["doc_id"]]
        taken[name] = taken.get(name, 0) + r["taken"]
        size[name], target[name] = r["source_size"], r["target"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
    assert all(abs(taken[k] - target[k]) <= 90 for k in target)
    # The same shares by repeated filling: weights 5, 2, 1, then 5 for the missing source.
    weights, want, left = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True)), dict.fromkeys(size, 0.0), float(sum(size.values()))
    while left > 1e-6:
        free = [k for k in size if want[k] < 3 * size[k] - 1e-9]
        share = left / sum(weights[k] for k in free)
        for k in free:
            add = min(share * weights[k], 3 * size[k] - want[k])
            want[k], left = want[k] + add, left - add
    assert all(abs(want[k] - target[k]) < 1e-3 for k in want)
    assert plan_mix(spark.createDataFrame([], DOCS)).count() == 0


@pytest.fixture(scope="module")
def model() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizers")
    return piece_model()


def odd_texts() -> list[str]:
    random.seed(3)
    parts = [" ", "  ", "a", "the", "é", "▁", "\n", "😀", "ß", "x=", "1", "'", "漢", "\0", "\xa0"]
    return ["", " ", "▁x ▁", "<s> </s> <unk> <0x0A>", "\t\t\tx", "é", *("".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(500))]


def test_pieces_equal_the_library(model):
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCoder(model)
    for text in odd_texts():
        want = library.encode(text, add_eos=True)
        ids, places = coder.encode(text)
        assert ids == want and coder.decode(ids) == library.decode(want)
        assert b"".join(text.encode()[a:b] for a, b in places) == text.encode()
        ((n, joined, decoded),) = coder.digests([text])
        assert (n, joined, decoded.decode()) == (len(want), " ".join(map(str, want)), library.decode(want))


def test_digests_come_from_aligned_pieces(spark, model):
    library, texts = sentencepiece.SentencePieceProcessor(model_proto=model), [None, *odd_texts()[:60]]
    found = digest_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["aligned"] and row["n_tokens"] == len(ids)
        assert (row["ids_sha256"], row["decoded_sha256"]) == (sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    rules = CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ["ﬁ ½ Å ｶﾞ ①", *odd_texts()]:
        if "\0" not in text:
            words = rules.apply(text)[0].replace("▁", " ").split(" ")
            assert "".join("▁" + w for w in words if w) == library.normalize(text)


def test_encoding_keeps_rows(spark, model):
    docs = spark.createDataFrame([(1, "s", None, "x"), (2, "s", "two words", None), (2, "s", "two words", None)], DOCS).withColumnRenamed("_key", "piece_ids")
    found = encode_documents(docs, model).collect()
    assert sorted(len(r["piece_ids"]) for r in found) == [1, 3, 3]
