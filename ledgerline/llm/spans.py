"""Finding, naming and replacing spans of a text with Spark's own functions.

Spans count code points; their end is exclusive. Everything happens within a
row, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters kept from before and after a match.
CONTEXT = 24
_FOUND = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def total(values: Column) -> Column:
    """The sum of an array's integers."""
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def running_totals(values: Column) -> Column:
    """Each element of an integer array plus all before it.

    Blocks are summed first, so that long arrays take little more than their
    length; folding them with an array as state would copy it at every step.
    """
    block = 64
    sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda j: total(F.slice(values, j * block + 1, F.lit(block))))
    heads = lambda s: F.transform(s, lambda _, j: total(F.slice(s, F.lit(1), j)))
    within = lambda i: total(F.slice(values, i - i % block + 1, i % block + 1))
    return let(let(sums, heads), lambda h: F.transform(values, lambda _, i: F.get(h, F.floor(i / block).cast("int")) + within(i)))


def matches(text: Column, pattern: str, needs: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern``: start, end, hit, and the text around it.

    Splitting at the pattern gives the pieces between the matches; the lengths
    of pieces and matches add up to the positions. ``needs`` is a simpler
    pattern that every text with a match contains; most texts don't, and end
    there.
    """
    parts = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    none = F.array().cast(_FOUND)

    def placed(p: Column) -> Column:
        ends = running_totals(F.transform(p["hits"], lambda hit, i: F.length(hit) + F.length(F.get(p["between"], i))))

        def found(hit: Column, i: Column, e: Column) -> Column:
            before, after = F.right(F.get(p["between"], i), F.lit(CONTEXT)), F.left(F.get(p["between"], i + 1), F.lit(CONTEXT))
            end = F.get(e, i)
            return F.struct((end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit"), before.alias("before"), after.alias("after"))

        return F.when(F.size(p["hits"]) > 0, let(ends, lambda e: F.transform(p["hits"], lambda hit, i: found(hit, i, e)))).otherwise(none)

    return F.when(F.regexp_like(text, F.lit(needs)), let(parts, placed)).otherwise(none)


def tagged(found: Column, order: int) -> Column:
    """Spans as sortable (start, order of the kind, end)."""
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("kind"), x["end"].alias("end")))


def joined(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of all spans by start, then by kind as listed, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def replaced(text: Column, spans: Column, labels: Sequence[str]) -> Column:
    """The text with every span replaced by its kind's label; of overlapping spans the first gives the label."""
    names = F.array(*map(F.lit, labels))
    ordered = F.array_sort(spans)

    def cut(s: Column) -> Column:
        reach = F.transform(s, lambda _, i: F.array_max(F.transform(F.slice(s, F.lit(1), i + 1), lambda x: x["end"])))

        def part(x: Column, i: Column, r: Column) -> Column:
            before = F.when(i > 0, F.get(r, i - 1)).otherwise(0)
            apart = F.concat(F.substring(text, before + 1, x["start"] - before), F.get(names, x["kind"]))
            return F.when(x["start"] >= before, apart).otherwise("")

        rest = lambda r: F.substring(text, F.element_at(r, -1) + 1, F.length(text))
        return let(reach, lambda r: F.concat(F.array_join(F.transform(s, lambda x, i: part(x, i, r)), ""), rest(r)))

    return F.when(F.size(spans) > 0, let(ordered, cut)).otherwise(text)
