"""User events: what comes before a purchase, and the fields of their JSON properties."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.clock import ntz_micros
from ledgerline.operators.sequence import materialise

PURCHASE = "purchase"


def events_before_purchase(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Each purchase with every event of the same user in the ``minutes`` before it; one row of NULLs if there is none.

    Time is cut into slots of that length. An event can only lead to purchases
    in its own slot or the next, so it is sent to both, and a purchase meets the
    events of one user and slot. A user with very many events is thus spread over time.
    """
    span = minutes * 60_000_000
    events = events.distinct().withColumn("_at", ntz_micros("ts"))
    slot = F.call_function("div", F.col("_at") - F.pmod("_at", F.lit(span)), F.lit(span))
    bought = events.where(F.col("event_type") == PURCHASE).select(
        "user_id", F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_ts"), F.col("_at").alias("_bought"), slot.alias("_slot")
    )
    earlier = events.where("user_id is not null and ts is not null").select(
        "user_id", "event_id", F.col("ts").alias("event_ts"), "event_type", "_at", F.explode(F.array(slot, slot + 1)).alias("_slot")
    )
    waited = F.col("_bought") - F.col("_at")
    same = (bought["user_id"] == earlier["user_id"]) & (bought["_slot"] == earlier["_slot"]) & (waited > 0) & (waited <= span)
    return bought.join(earlier, same, "left").select(bought["user_id"], "purchase_id", "purchase_ts", "event_id", "event_ts", "event_type")


class Number(str):
    """A JSON number as it is written."""


class Members(list):
    """The members of a JSON object, as pairs."""

    def __init__(self, pairs: list[tuple[str, object]]):
        super().__init__(pairs)
        if len({name for name, _ in pairs}) < len(pairs):
            raise ValueError("an object repeats a name")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")


def leaves(text: str) -> list[tuple[list[str], str, str | None]]:
    """The innermost values of a JSON text: path, kind (whole, number, boolean, text, null or malformed) and text.

    '[]' stands in a path for each array. Empty objects and arrays are values.
    """
    try:
        top = json.loads(text, object_pairs_hook=Members, parse_int=Number, parse_float=Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return [([], "malformed", text)]
    found, open_values = [], [([], top)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, Members) and value:
            open_values += [([*path, name], v) for name, v in reversed(value)]
        elif isinstance(value, list) and not isinstance(value, Members) and value:
            open_values += [([*path, "[]"], v) for v in reversed(value)]
        elif isinstance(value, list):
            found.append((path, "text", "{}" if isinstance(value, Members) else "[]"))
        elif isinstance(value, Number):
            whole = re.fullmatch("-?[0-9]+", value) and len(value) < 21 and -(2**63) <= int(value) < 2**63
            found.append((path, "whole" if whole else "number", str(value)))
        elif value is None or isinstance(value, bool):
            found.append((path, "null" if value is None else "boolean", None if value is None else str(value).lower()))
        else:
            found.append((path, "text", value))
    return found


def json_fields(rows: DataFrame, key: str, column: str) -> DataFrame:
    """One row per innermost value of the JSON texts in ``column``, in the one type that fits all values of its path.

    No schema is given. A path whose values are all whole numbers within 64 bits
    is BIGINT, all numbers DOUBLE, all true or false BOOLEAN, and anything else
    STRING, where values stand as written. Text that isn't JSON is kept as one
    row with an empty path and the type ``malformed``; so is text nested deeper
    than Python's parser can follow. NULL gives no row.
    """
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        valid = lambda s: s if s is None or s.isascii() else s.encode("utf-8", "replace").decode()
        for batch in batches:
            found = [(row, *leaf) for row, text in enumerate(batch.column(1).to_pylist()) if text is not None for leaf in leaves(text)]
            keys = batch.column(0).take(pa.array([f[0] for f in found], pa.int64()))
            paths = pa.array([[valid(p) for p in f[1]] for f in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([keys, paths, pa.array([f[2] for f in found], pa.string()), pa.array([valid(f[3]) for f in found], pa.string())], ["key", "path", "kind", "text"])

    values = materialise(rows.select(key, column).mapInArrow(run, f"key {kind}, path array<string>, kind string, text string"), "json-values")
    good, bad = values.where("kind <> 'malformed'"), values.where("kind = 'malformed'")
    only = lambda *kinds: (F.count_if(F.col("kind").isin(*kinds)) == F.count_if(F.col("kind") != "null")) & (F.count_if(F.col("kind") != "null") > 0)
    field = F.when(only("whole"), "BIGINT").when(only("whole", "number"), "DOUBLE").when(only("boolean"), "BOOLEAN").otherwise("STRING")
    fields = materialise(good.groupBy("path").agg(field.alias("field_type"), F.count(F.lit(1)).alias("n")), "json-fields")
    # A path on over a thousandth of all values is one of fewer than a thousand, so these are sent to every task.
    total = good.count()
    common, rare = F.broadcast(fields.where(F.col("n") * 1000 > total)), fields.where(F.col("n") * 1000 <= total)
    typed = good.join(common, "path").unionByName(good.join(common, "path", "left_anti").join(rare, "path")).drop("n")
    typed = typed.unionByName(bad.withColumn("field_type", F.lit("malformed")))
    given = lambda name, cast: F.when(F.col("field_type") == name, F.col("text").try_cast(cast))
    text: Column = F.when(F.col("field_type").isin("STRING", "malformed"), F.col("text"))
    return typed.select(
        F.col("key").alias(key), "path", "field_type", given("BIGINT", "bigint").alias("long_value"), given("DOUBLE", "double").alias("double_value"),
        given("BOOLEAN", "boolean").alias("boolean_value"), text.alias("string_value"),
    )
