"""Personal data and secrets: the fixed rules against Python's own matching, and what the methods add.

All addresses, numbers and keys here are made up.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from ledgerline.llm.personal import Selector, fit_selector, redact, report_personal
from ledgerline.llm.secrets import ALPHABETS, report_secrets

DOCS = "doc_id bigint, text string"
DIGEST = lambda found, kinds: hashlib.sha256(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)).encode()).hexdigest()


def luhn(digits: str) -> bool:
    twice = lambda d: d * 2 - 9 if d > 4 else d * 2
    return sum(twice(int(c)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def personal(text: str | None) -> str:
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    digits = lambda hit: re.sub("[^0-9]", "", hit)
    accept = [lambda _: True, lambda h: all(int(p) < 256 for p in h.split(".")), lambda h: 14 <= len(digits(h)) <= 19 and luhn(digits(h)), lambda h: 10 <= len(digits(h)) <= 15]
    found = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if accept[k](m[0])]
    return DIGEST(found, ["email", "ip", "card", "phone"])


def test_personal_rules_equal_plain_matching(spark):
    random.seed(3)
    texts = ["a@b.com_x@d.org", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255", "😀 x@y.z 😀+1 (555) 123-4567 4111 1111 1111 1111", "", None, "1" * 5000 + "@", "9.9 " * 3000 + "+1 234 567 8901"]
    texts += ["".join(random.choices(["1", "4", "9", " ", "-", ".", "+", "(", ")", "@", "a", "b.c", "255", "é", "4111111111111111"], k=60)) for _ in range(200)]
    found = report_personal(spark.createDataFrame(list(enumerate(texts)), DOCS), selector=Selector())
    for row in found.collect():
        assert row["base_sha256"] == personal(texts[row["doc_id"]])


def test_learned_selection_and_redaction(spark):
    random.seed(5)
    phone = lambda: f"({random.randint(200, 999)}) 555-{random.randint(1000, 9999)}"
    rows = [(i, f"please call +1 {phone()} today" if i % 2 else f"part no{random.randint(10**8, 10**9)}x in stock") for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, "please call 1 (415) 555-2671 today"), (901, None)], DOCS)
    selector = fit_selector(docs)
    texts = {r["doc_id"]: r["text"] for r in redact(docs, selector=selector).collect()}
    assert texts[1] == "please call [PHONE] today" and texts[0] == rows[0][1] and texts[901] is None
    assert texts[900] == "please call [NUMBER] today"
    empty = spark.createDataFrame([], DOCS)
    assert fit_selector(empty).model is None and report_personal(empty).count() == 0


def test_numbers_that_the_rules_miss_are_common(spark):
    random.seed(6)
    digits = lambda n: "".join(random.choices("23456789", k=n))
    ways = ["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "1 ({}) {}-{}"]
    missed = [f"you can reach us at {random.choice(ways).format(digits(3), digits(3), digits(4))} today" for _ in range(600)]
    others = [f"built {random.choice(['2024-05-17 10:30', 'no' + digits(9) + 'x', digits(10), '2023-11-02'])} in stock" for _ in range(300)]
    known = [f"you can reach us at +1 ({digits(3)}) {digits(3)}-{digits(4)} today" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(missed + others + known)), DOCS)
    texts = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert sum(texts[i] == "you can reach us at [NUMBER] today" for i in range(600)) >= 570
    assert sum(texts[600 + i] == others[i] for i in range(300)) >= 297


def test_secret_rules_and_random_tokens(spark):
    random.seed(4)
    texts = ["", None, 'PassWord : "abc.def=" TOKEN=x api_key==12345678', "AKIA" * 9, "f" * 3000, "token=" * 50 + "abcdef"]
    parts = ["token", "Secret", "apikey", '"', "'", " ", ":", "=", "abc", "ff00aa99", "AKIA", "9Z", "é", "0123456789abcdef"]
    texts += ["".join(random.choices(parts, k=40)) for _ in range(150)]
    keys = ["key " + "".join(random.choices(string.ascii_letters + string.digits, k=32)) for _ in range(60)]
    words = ["some_long_function_name_v2", "internationalization", "thequickbrownfoxjumpsover", "aaaaaaaaaaaaaaaaaaaaaaa"] * 15
    found = {r["doc_id"]: r for r in report_secrets(spark.createDataFrame(list(enumerate(texts + keys + words)), DOCS)).collect()}
    patterns = [r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", "AKIA[A-Z0-9]+", "[0-9a-f]+"]
    accept = [lambda m: len(m[2]) >= 6, lambda m: len(m[0]) >= 20, lambda m: len(m[0]) >= 24]
    for i, text in enumerate(texts):
        want = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if accept[k](m)]
        assert found[i]["base_sha256"] == DIGEST(want, ["assign", "access", "hex"])
    n = len(texts)
    assert sum("random" in found[i]["spans"] for i in range(n, n + 60)) >= 57
    assert not any("random" in found[i]["spans"] for i in range(n + 60, len(found)))
    assert report_secrets(spark.createDataFrame([], DOCS)).count() == 0


def test_random_keys_of_every_encoding(spark):
    random.seed(11)
    keys = [(name, "".join(random.choices(letters, k=40))) for name, letters in ALPHABETS.items() if name != "hex" for _ in range(50)]
    readable = ["internationalization", "thequickbrownfoxjumpsoverthelazydogs", "Donaudampfschifffahrtsgesellschaft", "THIS_IS_A_LONG_CONSTANT_NAME", "getUserAccountByEmailAddress"]
    readable += ["abcdefghijklmnopqrstuvwxyz", "12345678901234567890", "20240517103000123", "00000000000000000000000000000001", "2001-2002-2003-2004", "usr/local/share/applications"]
    readable += ["antidisestablishmentarianism", "pneumonoultramicroscopicsilicovolcanoconiosis", "ACGTTGCAACGTAGCTAGCTAGGATCCATGCA", "4111111111111111", "state-of-the-art-solutions"]
    docs = spark.createDataFrame(list(enumerate([f"see {t} there" for t in [k for _, k in keys] + readable * 20])), DOCS)
    found = {r["doc_id"]: r["spans"] for r in report_secrets(docs).collect()}
    for name in {n for n, _ in keys}:  # digits alone are also hexadecimal, so that a rule finds them
        assert sum(found[i] != "" for i, (n, _) in enumerate(keys) if n == name) >= 45, name
    assert not [t for i, t in enumerate(readable) if "random" in found[len(keys) + i]]


def test_a_part_of_the_documents_is_enough_to_learn(spark):
    random.seed(9)
    rows = [(i, f"call +1 (212) 555-{random.randint(1000, 9999)} now" if i % 2 else f"part no{random.randint(10**8, 10**9)}x in stock") for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    assert fit_selector(docs, sample_docs=400).model is not None


def test_every_document_counts_for_learning(spark):
    """The few documents with phone numbers are learned from, wherever their hashes lie among those of 20,000 others."""
    calls = spark.createDataFrame([(i, f"call +1 (212) 555-{i:04} now") for i in range(200)], DOCS)
    calls = calls.where(F.shiftrightunsigned(F.xxhash64("text", F.lit(11)), 1) > 2**62)
    others = spark.range(1000, 21_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("part no"), F.col("id") + 10**8, F.lit("x in stock")).alias("text"))
    assert fit_selector(calls.union(others)).model is not None
