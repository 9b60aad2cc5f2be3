"""Property tests: random small inputs against plain-Python brute force."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import tables
from tallyweave.config import DAY_MS
from tallyweave.operators import events as ev
from tallyweave.operators import records as rec
from tallyweave.plans import record_tables as rt
from tallyweave.sources import tagged

AS_OF = 1_743_465_600_000

# Invented events: few cities, subjects, users and actions so that groups repeat, and event
# times spread around the week and month boundaries, including exact edges and nulls.
edge_times = st.sampled_from([AS_OF - 8 * DAY_MS, AS_OF - 8 * DAY_MS + 1, AS_OF - 31 * DAY_MS,
                              AS_OF - 31 * DAY_MS + 1, AS_OF, AS_OF + DAY_MS, 0])
times = st.one_of(edge_times, st.integers(AS_OF - 40 * DAY_MS, AS_OF + 2 * DAY_MS), st.none())
event = st.tuples(st.sampled_from(["1", "2", "3"]), st.sampled_from(["u1", "u2", "U1", "u3"]),
                  st.sampled_from(["Alder", "alder", "Birch "]), st.sampled_from(["click", "Click", "view"]),
                  times, st.tuples(st.sampled_from(["article", "video"]), st.one_of(st.integers(0, 2), st.none())))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_force_stats(rows):
    out: dict = {}
    for event_id, user, city, etype, ts, (stype, sid) in rows:
        ts = 0 if ts is None else ts
        key = (city, stype, 0 if sid is None else sid, etype)
        acc = out.setdefault(key, [0, set(), 0, set()])
        if ts > AS_OF - 8 * DAY_MS:
            acc[0] += 1
            acc[1].add(user)
        if ts > AS_OF - 31 * DAY_MS:
            acc[2] += 1
            acc[3].add(user)
    return {k: (v[0], len(v[1]), v[2], len(v[3])) for k, v in out.items()}


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40))
def test_activity_stats_brute_force(spark, rows):
    raw = spark.createDataFrame(rows, "event_id string, user_id string, city string, event_type string, "
                                      "event_ts bigint, subject struct<type:string,id:int>")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in ev.activity_stats(ev.event_rows(raw), AS_OF).collect()}
    assert got == brute_force_stats(rows)


# Invented CSV lines: tags known and unknown, values with spaces, trailing commas, empties.
value = st.sampled_from(["", " ", "k1", " k2 ", "null", "NULL", "5", "0", "-3", "1.5", "x,y"])
line = st.builds(lambda tag, vals, trail: ",".join([tag] + vals) + trail,
                 st.sampled_from(["USER", "ACCOUNT", "COMPANY", "user", "VENDOR", ""]),
                 st.lists(value, max_size=6), st.sampled_from(["", ",", ",,"]))


def brute_force_parse(text, layouts):
    tokens = re.sub(",+$", "", text).split(",")
    names = layouts.get(tokens[0])
    if names is None or len(tokens) - 1 > len(names):
        return None
    return {names[i]: re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", t) for i, t in enumerate(tokens[1:])}


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30))
def test_tagged_parse_brute_force(spark, lines):
    profile = rt.profile(spark, tables("sf0.001"))
    layouts = {name: profile.field_names(name) for name in profile.layouts}
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = {r.line_id: r.fields for r in tagged.parse_tagged_lines(df, profile).collect()}
    expected = {i: f for i, f in ((i, brute_force_parse(t, layouts)) for i, t in enumerate(lines)) if f is not None}
    assert got == expected
    merged = rec.union_composites(rec.validate_records(tagged.parse_tagged_lines(df, profile), profile), profile)
    keys = [(r.recordType, r.accountId) for r in merged.collect()]
    assert len(keys) == len(set(keys))
