"""Events before purchases, typed JSON fields and streamed visits, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerline.plans.events import events_before_purchase, json_fields, leaves
from ledgerline.streaming.activity import EVENTS, closing_event, sessions_written, stream_activity_sessions

START = dt.datetime(2024, 3, 31, 1, 0)  # in some zones the clock jumps during the hours after this


def at(minutes, micros=0):
    return START + dt.timedelta(minutes=minutes, microseconds=micros)


def test_only_the_half_hour_before_counts(spark):
    rows = [
        (1, at(0), 7, "view", 1.0, None), (2, at(0, -1), 7, "view", 1.0, None), (3, at(30), 7, "purchase", 1.0, None), (3, at(30), 7, "purchase", 1.0, None),
        (4, at(30), 7, None, 1.0, None), (5, at(59), 7, "purchase", None, None), (6, at(29), 8, "view", 1.0, None), (7, None, 7, "purchase", 1.0, None),
        (8, at(30), None, "purchase", 1.0, None), (9, at(500), 7, "purchase", 1.0, None), (9, at(500), 7, "purchase", 2.0, None),
    ]
    found = events_before_purchase(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(((r["purchase_id"], r["event_id"]) for r in found), key=str) == sorted([(3, 1), (5, 3), (5, 4), (7, None), (8, None), (9, None), (9, None)], key=str)


def test_json_values_are_found_as_written():
    assert leaves(' {"a": {"b": [1, -0, 1.50, {"c": null}]}, "": "x", "e": {}, "f": []}\n') == [
        (["a", "b", "[]"], "whole", "1"), (["a", "b", "[]"], "whole", "-0"), (["a", "b", "[]"], "number", "1.50"), (["a", "b", "[]", "c"], "null", None),
        ([""], "text", "x"), (["e"], "text", "{}"), (["f"], "text", "[]"),
    ]
    assert leaves("9223372036854775808") == [([], "number", "9223372036854775808")] and leaves("-9223372036854775808")[0][1] == "whole"
    for bad in ("", "{", '{"a": 1, "a": 2}', "NaN", "01", "[1,]", "{'a': 1}", '"\n"', "[" * 200_000, "﻿1"):
        assert leaves(bad) == [([], "malformed", bad)]


def test_fields_get_one_type_each(spark):
    texts = ['{"n": 1, "d": 1, "t": true, "s": 1.0, "z": null}', '{"n": null, "d": 1e2, "t": false, "s": "x", "s2": "\\ud800é"}', None, '{"n": 2', '{"s": true, "n": 3}']
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "event_id bigint, props string, path string")
    found = {(r["event_id"], ".".join(r["path"])): tuple(r)[2:] for r in json_fields(rows, "event_id", "props").collect()}
    no = (None, None, None)
    assert found == {
        (0, "n"): ("BIGINT", 1, *no), (1, "n"): ("BIGINT", None, *no), (4, "n"): ("BIGINT", 3, *no),
        (0, "d"): ("DOUBLE", None, 1.0, None, None), (1, "d"): ("DOUBLE", None, 100.0, None, None),
        (0, "t"): ("BOOLEAN", None, None, True, None), (1, "t"): ("BOOLEAN", None, None, False, None),
        (0, "s"): ("STRING", *no, "1.0"), (1, "s"): ("STRING", *no, "x"), (4, "s"): ("STRING", *no, "true"),
        (0, "z"): ("STRING", *no, None), (1, "s2"): ("STRING", *no, "?é"), (3, ""): ("malformed", *no, '{"n": 2'),
    }
    assert json_fields(rows.limit(0), "event_id", "props").collect() == []


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_visits_are_the_same_however_events_arrive(spark, tmp_path, zone):
    random.seed(4)
    times = sorted([at(random.randint(0, 900), random.randint(0, 3)) for _ in range(150)] + [at(1000), at(1030), at(1060, 1)])
    rows = [(i, t, random.choice([1, 1, 2, None]) if t < at(1000) else 9, random.choice(["view", "purchase", None]), 1.0, None) for i, t in enumerate(times)]
    visits = []
    for _, t, user, kind, *_ in sorted((r for r in rows if r[2] is not None), key=lambda r: (r[2], r[1])):
        if not visits or visits[-1][0] != user or t - visits[-1][2] > dt.timedelta(minutes=30):
            visits.append([user, t, t, 0, 0])
        visits[-1][2:] = [t, visits[-1][3] + 1, visits[-1][4] + (kind == "purchase")]
    assert [9, at(1000), at(1030), 2] in [v[:4] for v in visits]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        folder, out = str(tmp_path / "landing"), str(tmp_path / "out")
        last = int((times[-1] - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
        cuts = [0, *sorted(random.sample(range(1, len(rows)), 2)), len(rows)]
        parts = [rows[a:b] + rows[max(a, b - 2) : b] for a, b in zip(cuts, cuts[1:])]
        for part in [*(spark.createDataFrame([*p, (0, None, 1, "view", 1.0, None)], EVENTS) for p in parts), closing_event(spark, last)]:
            part.write.mode("append").parquet(folder)
            stream_activity_sessions(spark.readStream.schema(EVENTS).parquet(folder), out, str(tmp_path / "checkpoint"))
        assert sorted(map(list, sessions_written(spark, out).collect())) == visits
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
