"""Secrets: rules for known forms, and a battery of randomness tests over other tokens.

Fixed rules find assigned passwords, access key ids and hexadecimal strings.
Besides, every long token is tested. Its encoding is inferred from its
characters. A random string of that encoding passes three tests: chi-squared
uniformity over the alphabet, the number of runs of one character class, and
the serial correlation of neighbouring characters. Short readable tokens can
pass such tests too. So each token is also tested against readable text: how
much likelier are its characters, its runs and its neighbours if they are
random? The inverse of that ratio bounds the probability that a readable token
of its length looks so random. These bounds are cut by the Benjamini-Hochberg
rule over all tokens of the corpus, which limits the share of false finds at
any length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spans import joined, let, matches, tagged
from ledgerline.operators.sequence import materialise

KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"((?i:password|passwd|secret|token|api_?key))[\"']?+\x20*+[:=]\x20*+[\"']?+([A-Za-z0-9+/_.=-]++)"
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+"

#: Alphabets by name, smallest first; a token's encoding is the first that holds all its characters.
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
}
#: All characters that a token may hold.
CHARACTERS = ALPHABETS["decimal"] + ALPHABETS["lower"] + ALPHABETS["upper"] + "+/-_="
#: Letters of English text, in percent.
LETTER_SHARES = {
    "a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0, "j": 0.15, "k": 0.77, "l": 4.0, "m": 2.4,
    "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.095, "r": 6.0, "s": 6.3, "t": 9.1, "u": 2.8, "v": 0.98, "w": 2.4, "x": 0.15, "y": 2.0, "z": 0.074,
}
#: The part of readable letters that may come from anywhere, such as other languages and abbreviations.
FOREIGN = 0.2
#: In readable tokens, how often a character has the class of the one before, and a vowel follows a vowel or a consonant.
SAME_CLASS, VOWEL_AFTER_VOWEL, VOWEL_AFTER_CONSONANT = 0.85, 0.2, 0.5
#: How often a digit repeats the one before, or is the next higher one, in ordinary numbers.
SAME_DIGIT, NEXT_DIGIT = 0.2, 0.12
#: Steps of the common logarithm in which probabilities are counted, and the smallest one told apart.
STEP, MOST = 0.1, 60.0


def rule_spans(text: Column) -> dict[str, Column]:
    """The accepted matches of each fixed rule."""
    value = lambda x: F.regexp_extract(x["hit"], "^" + ASSIGN, 2)
    return {
        "assign": F.filter(matches(text, ASSIGN, needs="[:=]"), lambda x: F.length(value(x)) >= 6),
        "access": matches(text, ACCESS, needs="AKIA"),
        "hex": matches(text, HEX, needs="[0-9a-f]{24}"),
    }


def _readable_neighbours() -> list[float]:
    """-log10 of the probability that one character follows another in readable text, for all pairs of CHARACTERS."""
    shares = {c: (1 - FOREIGN) * share / sum(LETTER_SHARES.values()) + FOREIGN / 26 for c, share in LETTER_SHARES.items()}
    vowels = sum(shares[c] for c in "aeiouy")
    kind = lambda c: "digit" if c.isdigit() else "lower" if c.islower() else "upper" if c.isupper() else "sign"

    def probability(a: str, b: str) -> float:
        same = SAME_CLASS if kind(a) == kind(b) else (1 - SAME_CLASS) / 3
        if b.isdigit():
            step = (int(b) - int(a)) % 10 if a.isdigit() else None
            return same * (0.1 if step is None else {0: SAME_DIGIT, 1: NEXT_DIGIT}.get(step, (1 - SAME_DIGIT - NEXT_DIGIT) / 8))
        if not b.isalpha():
            return same / 5
        vowel = vowels if not a.isalpha() else VOWEL_AFTER_VOWEL if a.lower() in "aeiouy" else VOWEL_AFTER_CONSONANT
        letter = shares[b.lower()]
        return same * (vowel * letter / vowels if b.lower() in "aeiouy" else (1 - vowel) * letter / (1 - vowels))

    return [-math.log10(probability(a, b)) for a in CHARACTERS for b in CHARACTERS]


def _changes(alphabet: str) -> float:
    """The probability that two random characters of ``alphabet`` differ in class."""
    classes = [sum(test(c) for c in alphabet) for test in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum())]
    return 1 - sum((n / len(alphabet)) ** 2 for n in classes)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _neighbours(values: Column, combine) -> Column:
    return _total(F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values)), combine))


def battery(token: Column, limit: float) -> Column:
    """Whether ``token`` passes as random, and -log10 of the bound on the probability that a readable one looks so random.

    Each test's statistic is turned into a normal score; the token passes if
    all scores are within ``limit``. The evidence against readable text is the
    likelihood ratio of the same three properties: how evenly characters are
    used, how often their class changes, and how they follow each other.
    Tokens of one class have no runs to test, so that the other two decide.
    """
    letters = ALPHABETS["lower"] + ALPHABETS["upper"]
    kinds = F.translate(token, "0123456789" + letters + "+/-_=", "0" * 10 + "a" * 26 + "A" * 26 + "-" * 5)
    encoding = lambda a: F.struct(F.lit(a).alias("alphabet"), F.lit(float(len(a))).alias("k"), F.lit(_changes(a)).alias("changes"))
    fits = lambda a: F.regexp_like(token, F.lit(f"^[{a.replace('-', chr(92) + '-')}]+$"))
    inferred = F.coalesce(*[F.when(fits(a), encoding(a)) for a in ALPHABETS.values()], encoding(ALPHABETS["base64"]))
    chars = lambda text: F.filter(F.split(text, ""), lambda c: c != "")
    readable = F.split(F.lit(" ".join(f"{x:.3f}" for x in _readable_neighbours())), " ").cast("array<double>")

    def prepared(t: Column) -> Column:
        codes = F.transform(chars(token), lambda c: F.instr(t["alphabet"], c).cast("double"))
        places = F.transform(chars(token), lambda c: F.instr(F.lit(CHARACTERS), c) - 1)
        ratio = _neighbours(places, lambda a, b: F.get(readable, a * len(CHARACTERS) + b) - F.log10(t["k"]))
        changes = _neighbours(chars(kinds), lambda a, b: (a != b).cast("double"))
        return F.struct(t["k"].alias("k"), t["changes"].alias("expected"), codes.alias("codes"), changes.alias("changes"), ratio.alias("ratio"))

    def tests(t: Column) -> Column:
        k, codes, n = t["k"], t["codes"], F.size(t["codes"]).cast("double")
        # Chi-squared over the alphabet, as a normal score by Wilson and Hilferty.
        squares = _total(F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda d: d == c)).cast("double"), F.lit(2.0))))
        spread = 2 / (9 * (k - 1))
        uniform = (F.cbrt((k * squares / n - n) / (k - 1)) - (1 - spread)) / F.sqrt(spread)
        # Runs of one class: digits, lower case, upper case, other.
        runs = (t["changes"] - (n - 1) * t["expected"]) / F.sqrt((n - 1) * t["expected"] * (1 - t["expected"]) + 0.25)
        # Correlation of each character's place in the alphabet with the next one's.
        off = let(_total(codes) / n, lambda mean: F.transform(codes, lambda c: c - mean))
        serial = let(off, lambda x: _neighbours(x, lambda a, b: a * b) / (_total(F.transform(x, lambda c: c * c)) + 1e-9)) * F.sqrt(n)
        passes = (F.abs(runs) < limit) & (uniform < limit) & (F.abs(serial) < limit)
        evidence = F.greatest(F.least(t["ratio"], F.lit(MOST)), F.lit(0.0))
        return F.struct(passes.alias("passes"), evidence.alias("evidence"))

    return let(let(inferred, prepared), tests)


def _cutoff(tokens: DataFrame, false_share: float) -> float:
    """The least evidence at which at most ``false_share`` of the tokens found are readable ones.

    ``tokens`` has one row per tested token. They are counted by steps of the
    logarithm, so that a few hundred rows reach this function at any size.
    """
    by_step = F.floor(F.when(F.col("passes"), F.col("evidence")).otherwise(0.0) / STEP)
    counts = sorted(tokens.groupBy(by_step.cast("int").alias("step")).agg(F.count(F.lit(1))).collect(), reverse=True)
    total, found, best = sum(n for _, n in counts), 0, math.inf
    for step, n in counts:
        found += n
        if 10 ** (-step * STEP) * total <= false_share * found:
            best = step * STEP
    return best


def report_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 16, limit: float = 3.3, false_share: float = 0.01) -> DataFrame:
    """Per row of ``docs``: the rules' matches by kind, their digest, and all spans.

    Tokens of at least ``least_length`` characters that overlap no rule's match
    are tested. The texts are read once; what follows works on the spans found.
    A NULL text counts as empty. Repeated rows are reported one by one, and
    their tokens count again. An empty table gives an empty report.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rules = F.concat(*[tagged(found, i) for i, found in enumerate(rule_spans(F.col("_text")).values())])
    tokens = matches(F.col("_text"), TOKEN % least_length, needs=f"[A-Za-z0-9+/_=-]{{{least_length}}}")
    both = F.struct(rules.alias("rules"), tokens.alias("tokens"))
    free = lambda p: F.filter(p["tokens"], lambda x: ~F.exists(p["rules"], lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    tested = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), battery(x["hit"], limit).alias("test"))
    parts = let(both, lambda p: F.struct(p["rules"].alias("rules"), F.transform(free(p), tested).alias("tokens")))
    found = materialise(rows.select("_key", parts.alias("p")).select("_key", "p.rules", "p.tokens"), "secret-spans")

    cutoff = _cutoff(found.select(F.explode("tokens").alias("t")).select("t.test.*"), false_share)
    chosen = F.filter("tokens", lambda x: x["test"]["passes"] & (x["test"]["evidence"] >= float(cutoff)))
    count = lambda i: F.size(F.filter("rules", lambda x: x["kind"] == i)).cast("bigint")
    return found.select(
        F.col("_key").alias(key), *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
        F.sha2(joined(F.col("rules"), KINDS), 256).alias("base_sha256"), joined(F.concat("rules", tagged(chosen, 3)), KINDS).alias("spans"),
    )
