"""Personal data: rules with validation, and boosted trees over a wider set of candidates.

Fixed rules find e-mail addresses, IP addresses, payment cards and phone
numbers. Besides, generators with high recall propose every span that might be
one. Gradient-boosted trees learn which of them are, from all
documents. What the rules found there is written in the other ways in which
people write it, and set against numbers and names known to be something else.
So the trees learn forms that no rule covers, and what the rules miss is never
taken for a false find. A threshold for each kind, calibrated on documents held
back, selects further spans. The trees are turned into a column expression, so
that one pass over the texts, without a shuffle, does all the work.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spans import joined, let, matches, replaced, tagged
from ledgerline.operators.sequence import materialise

#: Spans of the rules, then those that the trees select.
KINDS = ("email", "ip", "card", "phone", "address", "number")
LABELS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[ADDRESS]", "[NUMBER]")

# A match starts where a run of its first characters starts, or right after the
# last match; other places can't match. Possessive quantifiers never go back,
# so that time grows with the length of the text only.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Generators of candidates: anything around an at sign, and any number of some length.
ADDRESS_LIKE = r"(?:(?<![^\s<>\"'(),;@])|\G)[^\s<>\"'(),;@]++@[^\s<>\"'(),;@]++"
NUMBER_LIKE = r"(?:(?<![0-9])|\G)\(?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+"

FEATURES = ("digits", "length", "groups", "longest", "dots", "dashes", "brackets", "letter_before", "letter_after", "letters", "at", "quoted", "cue", "checksum", "domain")
#: An address that mail reaches ends with the name of a top-level domain.
DOMAIN = r"\.\p{L}{2,}[^\p{L}0-9]*$"
#: Dates, year first or last, with or without a time.
DATE = r"^(?:(?:19|20)[0-9]{2}([-/. ])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/. ])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
_CUE = r"(?i)(?:tel|phone|call|fax|mobile|mail|contact|card|visa|account|addr|ip)[^A-Za-z]*$"


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def luhn(hit: Column) -> Column:
    """Whether the digits of ``hit`` pass the checksum of card numbers."""
    digits = F.split(F.reverse(_digits(hit)), "")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    terms = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0


def rule_spans(text: Column) -> dict[str, Column]:
    """The accepted matches of each fixed rule."""
    size = lambda x: F.length(_digits(x["hit"]))
    return {
        "email": matches(text, EMAIL, needs="@"),
        "ip": F.filter(matches(text, IP, needs=r"[0-9]\.[0-9]"), lambda x: F.regexp_like(x["hit"], F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))),
        "card": F.filter(matches(text, CARD, needs="[0-9]"), lambda x: size(x).between(14, 19) & luhn(x["hit"])),
        "phone": F.filter(matches(text, PHONE, needs=r"\+[0-9]"), lambda x: size(x).between(10, 15)),
    }


def features(x: Column) -> list[Column]:
    """Format and context of a candidate."""
    hit = x["hit"]
    groups = F.filter(F.split(hit, "[^0-9]+"), lambda g: g != "")
    n = lambda chars: (F.length(hit) - F.length(F.regexp_replace(hit, chars, ""))).cast("double")
    yes = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return [
        n("[0-9]"), F.length(hit).cast("double"), F.size(groups).cast("double"), F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double"),
        n(r"\."), n("-"), n("[()]"), yes(F.regexp_like(x["before"], F.lit(r"\p{L}$"))), yes(F.regexp_like(x["after"], F.lit(r"^\p{L}"))),
        n(r"[^\p{L}]"), n("@"), yes(F.regexp_like(x["before"], F.lit("[\"'=:]$"))), yes(F.regexp_like(x["before"], F.lit(_CUE))),
        yes(luhn(hit)), yes(F.regexp_like(hit, F.lit(DOMAIN))),
    ]


def candidates(text: Column) -> Column:
    """Every span that might be personal data, with its features; the spans may overlap."""
    proposed = {4: matches(text, ADDRESS_LIKE, needs="@"), 5: matches(text, NUMBER_LIKE, needs="[0-9]")}
    shaped = lambda kind: lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"), F.array(*features(x)).alias("features"))
    return F.concat(*[F.transform(found, shaped(kind)) for kind, found in proposed.items()])


def _overlaps(x: Column, spans: Column) -> Column:
    return F.exists(spans, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))


def _tree(node, x: Column) -> Column:
    """A fitted regression tree as a column expression over an array of features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(x, F.lit(split.featureIndex())) <= float(split.threshold()), _tree(node.leftChild(), x)).otherwise(_tree(node.rightChild(), x))


def _example(kind: int, label: int, hit: Column, before: Column | str, after: Column) -> Column:
    before = F.lit(before) if isinstance(before, str) else before
    return F.struct(F.lit(kind).alias("kind"), F.lit(float(label)).alias("label"), hit.alias("hit"), before.alias("before"), after.alias("after"))


def _rewritten(kind: str, x: Column) -> Column:
    """A rule's match in forms that the rule doesn't accept, and lookalikes that aren't personal data."""
    hit, before, after = x["hit"], x["before"], x["after"]
    digits = _digits(hit)
    if kind == "email":
        forms = [(1, hit, before), (1, F.regexp_replace(hit, "@.", "@\u00fc"), before)]
        forms += [(0, F.regexp_replace(hit, "@.*", end), before) for end in ("@1.20.3", "@host")]
        return F.array(*[_example(4, label, form, context, after) for label, form, context in forms])
    if kind == "ip":  # The rule takes all valid ones, so that other numbers of this form are none.
        forms = [(0, hit, before)]
    elif kind == "card":
        wrong = F.concat(F.left(digits, F.length(digits) - 1), ((F.right(digits, F.lit(1)).cast("int") + 1) % 10).cast("string"))
        grouped = lambda number, by: F.regexp_replace(number, "([0-9]{4})(?=[0-9])", f"$1{by}")
        forms = [(1, grouped(digits, by), before) for by in (".", " - ", "/")]
        forms += [(0, wrong, before), *[(0, grouped(wrong, by), before) for by in (" ", "-", ".")]]
    else:
        local = F.right(digits, F.lit(10))
        part = lambda at, n: F.substring(local, at, n)
        area, middle, last = part(1, 3), part(4, 3), part(7, 4)
        pairs = F.concat_ws(" ", F.concat(F.lit("0"), part(1, 1)), *[part(at, 2) for at in (2, 4, 6, 8)])
        forms = [(1, F.concat(F.lit("("), area, F.lit(") "), middle, F.lit("-"), last), before), (1, F.substring(hit, 2, 1000), before), (1, pairs, before)]
        forms += [(1, F.concat_ws(by, area, middle, last), before) for by in ("-", ".", " ", "/")]
        # Without a break it is a phone number only if the text says so.
        forms += [(1, local, "phone: "), (0, local, "order "), (0, local, "x")]
        date = F.concat_ws("-", F.concat(F.lit("20"), part(1, 2)), F.lit("11"), F.concat(F.lit("1"), part(3, 1)))
        forms += [(0, date, before), (0, F.concat(date, F.lit(" 1"), part(4, 1)), before)]
    return F.array(*[_example(5, label, form, context, after) for label, form, context in forms])


def _known_others(text: Column, rules: Column) -> Column:
    """Candidates that are surely no personal data: parts of identifiers, dates, wrong checksums, names without a domain."""
    free = lambda found: F.filter(found, lambda x: ~_overlaps(x, rules))

    def other(x: Column) -> Column:
        hit, size = x["hit"], F.length(_digits(x["hit"]))
        glued = F.regexp_like(hit, F.lit("^[0-9]+$")) & (F.regexp_like(x["before"], F.lit(r"\p{L}$")) | F.regexp_like(x["after"], F.lit(r"^\p{L}")))
        return glued | F.regexp_like(hit, F.lit(DATE)) | (size.between(14, 19) & ~luhn(hit))

    names = F.filter(free(matches(text, ADDRESS_LIKE, needs="@")), lambda x: ~F.regexp_like(x["hit"], F.lit(DOMAIN)))
    numbers = F.filter(free(matches(text, NUMBER_LIKE, needs="[0-9]")), other)
    plain = lambda kind: lambda x: _example(kind, 0, x["hit"], x["before"], x["after"])
    return F.concat(F.transform(names, plain(4)), F.transform(numbers, plain(5)))


class Selector:
    """Boosted trees with a threshold per kind: a candidate is selected if its margin reaches it."""

    def __init__(self, model=None, thresholds: dict[int, float] | None = None):
        self.model, self.thresholds = model, thresholds or {}

    def margin(self, x: Column) -> Column:
        total = F.lit(0.0)
        for weight, tree in zip(self.model.treeWeights, self.model.trees, strict=True):
            total = total + float(weight) * _tree(tree._call_java("rootNode"), x)
        return total

    def selects(self, x: Column) -> Column:
        """Whether the candidate ``x``, with its kind and features, is selected."""
        least = F.lit(float("inf"))
        for kind, threshold in self.thresholds.items():
            least = F.when(x["kind"] == kind, float(threshold)).otherwise(least)
        return F.lit(False) if not self.thresholds else self.margin(x["features"]) >= least


def fit_selector(docs: DataFrame, text: str = "text", sample_docs: int | None = None, precision: float = 0.99, trees: int = 8, depth: int = 3, seed: int = 11) -> Selector:
    """Learn to tell personal data in any form from other numbers and names, from all documents, or about ``sample_docs`` of them.

    The examples are the rules' matches, rewritten, and candidates known to be
    something else. Candidates of which neither is known count for nothing.
    Examples with equal features are one weighted row, so that the table to learn
    from grows with the forms that occur, not with the documents. A
    quarter of the documents is held back to calibrate the threshold of each
    kind: the lowest at which ``precision`` of the selected examples are
    personal data, where both sorts weigh the same. A kind without examples of
    both sorts, or without such a threshold, is not selected.
    """
    draw = F.shiftrightunsigned(F.xxhash64(text, F.lit(seed)), 1)  # 63 bits, fine enough for any number of documents
    rows = docs.select(F.col(text).alias("text"), draw.alias("draw"))
    if sample_docs is not None:
        share = min(1.0, sample_docs / max(1, docs.count()))
        rows = rows.where(F.col("draw") <= min(int(share * 2**63), 2**63 - 1))
    found = rule_spans(F.col("text"))
    spans = F.concat(*[tagged(hits, i) for i, hits in enumerate(found.values())])
    rewrite = lambda kind: lambda x: _rewritten(kind, x)
    rewritten = F.concat(*[F.flatten(F.transform(hits, rewrite(kind))) for kind, hits in found.items()])
    examples = rows.select("draw", F.explode(F.concat(rewritten, _known_others(F.col("text"), spans))).alias("c"))
    examples = examples.select((F.pmod("draw", F.lit(4)) == 0).alias("held"), "c.kind", "c.label", F.array(*features(F.col("c"))).alias("x"))
    examples = examples.select("held", "kind", "label", *[F.col("x")[i].alias(name) for i, name in enumerate(FEATURES)])
    sample = materialise(examples.groupBy(*examples.columns).agg(F.count(F.lit(1)).cast("double").alias("n")), "personal-examples")
    if len({(r["held"], r["label"]) for r in sample.select("held", "label").distinct().collect()}) < 4:
        return Selector()
    sample = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, weightCol="n").fit(sample.where("NOT held").select("features", "label", "n"))
    margin = F.round(Selector(model).margin(F.array(*FEATURES)), 2)
    # One row per kind and rounded margin: a bounded table, from the highest down.
    counted = sorted(sample.where("held").groupBy("kind", margin.alias("m")).agg(F.sum((1 - F.col("label")) * F.col("n")), F.sum(F.col("label") * F.col("n"))).collect(), reverse=True)
    thresholds = {}
    for kind in (4, 5):
        steps = [(at, bad, good) for k, at, bad, good in counted if k == kind]
        others, personal = sum(bad for _, bad, _ in steps), sum(good for *_, good in steps)
        wrong = right = 0.0
        for at, bad, good in steps if others and personal else []:
            wrong, right = wrong + bad / others, right + good / personal
            if right >= precision * (right + wrong):
                thresholds[kind] = at - 0.005
    return Selector(model, thresholds)


def find_personal(docs: DataFrame, selector: Selector, text: str = "text", out: str = "found") -> DataFrame:
    """Add a column with all spans of each text as (start, kind, end); NULL texts have none.

    The rules' matches always stay. Selected candidates that overlap none of
    them are added.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rules = F.concat(*[tagged(found, i) for i, found in enumerate(rule_spans(whole).values())])
    if not selector.thresholds:
        return docs.withColumn(out, rules)
    both = F.struct(rules.alias("rules"), candidates(whole).alias("more"))
    more = lambda p: F.filter(p["more"], lambda x: ~_overlaps(x, p["rules"]) & selector.selects(x))
    bare = lambda spans: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return docs.withColumn(out, let(both, lambda p: F.concat(p["rules"], bare(more(p)))))


def redact(docs: DataFrame, text: str = "text", selector: Selector | None = None) -> DataFrame:
    """``docs`` with every span of personal data replaced by its label; NULL texts stay NULL."""
    name = "_personal_spans"
    found = find_personal(docs, selector or fit_selector(docs, text), text, name)
    return found.withColumn(text, replaced(F.col(text), F.col(name), LABELS)).drop(name)


def report_personal(docs: DataFrame, key: str = "doc_id", text: str = "text", selector: Selector | None = None) -> DataFrame:
    """Per row of ``docs``: the rules' matches by kind, their digest, and all spans.

    Repeated rows are reported one by one, and an empty table gives an empty
    report. Other columns aren't read.
    """
    found = find_personal(docs.select(F.col(key), F.col(text).alias("_text")), selector or fit_selector(docs, text), "_text", "_found")
    count = lambda i: F.size(F.filter("_found", lambda x: x["kind"] == i)).cast("bigint")
    rules = F.filter("_found", lambda x: x["kind"] < 4)
    return found.select(
        key, *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])], F.sha2(joined(rules, KINDS), 256).alias("base_sha256"), joined(F.col("_found"), KINDS).alias("spans"),
    )
