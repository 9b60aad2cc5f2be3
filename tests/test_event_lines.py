"""JSON Lines events: good and bad lines, the summary round trip and the report text."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import  tables
from tallyweave.operators import events as ev
from tallyweave.sources import files

AS_OF = 1_706_918_400_000  # 2024-02-03T00:00:00Z

# Invented event lines: good ones with edge values, and one of each kind of bad line.
GOOD = [
    '{"id":1,"userId":"u1","city":"Alder","eventType":"click","timestamp":1706832000000,"eventSubject":{"type":"article","id":1}}',
    '{"id":2,"userId":"u1","city":"Alder","eventType":"click","timestamp":1706227200001,"eventSubject":{"type":"article","id":1}}',
    '{"id":3,"userId":"u2","city":"Alder","eventType":"click","timestamp":1706227200000,"eventSubject":{"type":"article","id":1}}',
    '{"id":4,"userId":"u3","city":"Alder","eventType":"click","timestamp":1704240000001,"eventSubject":{"type":"article","id":1}}',
    '{"id":5,"userId":"u4","city":"Alder","eventType":"view","timestamp":1704240000000,"eventSubject":{"type":"article","id":1}}',
    '{"id":5,"userId":"u1","city":"Alder","eventType":"click","timestamp":1710000000000,"eventSubject":{"type":"webpage","id":1}}',
    '{"id":"e7","userId":"u1","city":"Birch/East","eventType":"view","eventSubject":{"type":"article","id":1}}',
    '  {"eventSubject":{"type":"video"},"city":"\\u00c4rnholm","eventType":"like","userId":"u9","id":-12,"device":"tab"} ',
]
BAD = {
    "": "blank",
    "  \t ": "blank",
    '{"id":1,"userId":"u1","city":"C","eventType":"v","timestamp": 17': "malformed",
    '[{"id":1}]': "malformed",
    '"just text"': "malformed",
    '{"id":1,"userId":"u1","city":"C","eventType":"v","eventSubject":{"type":"a"}}}': "malformed",
    '{"id":1,"userId":"u1","city":"C","eventType":"v","eventSubject":{"type":"a"}} {"id":2}': "malformed",
    '{"id":1,"userId":"u1","eventType":"v","timestamp":1,"eventSubject":{"type":"a","id":1}}': "missing_field",
    '{"id":1,"userId":"u1","city":"C","eventType":"v","timestamp":1}': "missing_field",
    '{"id":1,"userId":null,"city":"C","eventType":"v","eventSubject":{"type":"a"}}': "missing_field",
    '{"id":1,"userId":"u1","city":"C","eventType":"v","timestamp":"soon","eventSubject":{"type":"a","id":1}}': "wrong_type",
    '{"id":1,"userId":"u1","city":"C","eventType":"v","timestamp":"1700000000000","eventSubject":{"type":"a","id":1}}': "wrong_type",
    '{"id":1.5,"userId":"u1","city":"C","eventType":"v","eventSubject":{"type":"a","id":1}}': "wrong_type",
    '{"id":1,"userId":5,"city":"C","eventType":"v","eventSubject":{"type":"a","id":1}}': "wrong_type",
    '{"id":1,"userId":"u","city":"C","eventType":"v","eventSubject":{"type":"a","id":3000000000}}': "wrong_type",
}


def _lines(spark, values):
    rows = [(i, "f.jsonl", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, value string")


def test_grouped_lists_hold_every_event_in_order(spark):
    events = ev.event_rows(spark.read.parquet(tables("odd") + "/activity_events.parquet"))
    by_city = ev.group_events_by_city(events)
    sizes = by_city.select(F.sum(F.size("events"))).first()[0]
    assert sizes == events.count()
    for row in by_city.limit(5).collect():
        keys = [(e.timestamp, e.id, e.userId, e.eventType, e.eventSubject.type, e.eventSubject.id) for e in row.events]
        assert keys == sorted(keys)
    by_subject = ev.group_events_by_subject(events)
    assert by_subject.select(F.sum(F.size("events"))).first()[0] == events.count()


def test_a_subject_without_a_type_is_reported(spark):
    event = ("e", "c", None, 4, "view", "u", 0)
    events = spark.createDataFrame([event, ("f", "c", "t", 1, "view", "u", 0)], "event_id string, city string, subject_type string, "
                                   "subject_id int, event_type string, user_id string, event_ts long")
    text = ev.city_report(events).first().text
    assert "Subject#1 - EventSubject(type=null, id=4)\n" in text and "Subject#2 - EventSubject(type=t, id=1)\n" in text


def test_a_pointer_file_is_replaced_in_one_step(spark, scratch):
    for text in ("1", "22", "3"):
        files.write_text_file(spark, f"{scratch}/CURRENT", text)
        assert files.read_text_file(spark, f"{scratch}/CURRENT") == text
    assert not files.exists(spark, f"{scratch}/CURRENT.tmp")


def optimized_plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_a_large_city_is_put_together_from_single_values(spark):
    row = "event_id string, city string, subject_type string, subject_id int, event_type string, user_id string, event_ts long"
    events = spark.createDataFrame([("e1", "c", None, 1, "view", "u", 0), ("e2", "c", "", 1, "view", "u", 0)], row)
    collected = [line for line in optimized_plan(ev.group_events_by_city(events)) if "collect_list" in line and "event_id#" in line]
    assert [line.count("event_id#") for line in collected] == [1]  # every value is shuffled once
    report = ev.city_report(events)
    assert "lambda" not in optimized_plan(report)[0]  # the last step joins finished pieces and builds no others
    subjects = [line.strip() for line in report.first().text.splitlines() if "Subject#" in line]
    assert subjects == ["Subject#1 - EventSubject(type=null, id=1)", "Subject#2 - EventSubject(type=, id=1)"]
