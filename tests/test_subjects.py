"""Related subjects and the conversion funnel on invented events."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from tallyweave.config import DAY_MS, DEFAULT_AS_OF_MS
from tallyweave.operators import subjects

EVENT = "subject_type string, subject_id int, user_id string, event_type string, event_ts long"


def funnel(spark, steps):
    rows = [("s", 1, user, kind, DEFAULT_AS_OF_MS + at) for user, kind, at in steps]
    return [tuple(r)[2:] for r in subjects.conversion_funnel(spark.createDataFrame(rows, EVENT), DEFAULT_AS_OF_MS).collect()]


def test_steps_count_in_order_and_at_equal_times(spark):
    assert funnel(spark, [("a", "view", 5), ("a", "click", 5), ("a", "purchase", 5),  # all at once
                          ("b", "purchase", 1), ("b", "click", 2), ("b", "view", 3),  # backwards
                          ("c", "view", 1), ("c", "purchase", 2), ("c", "click", 3),  # bought before clicking
                          ("d", "view", 1), ("d", "purchase", 3), ("e", "click", 1), ("e", "purchase", 2)]) == [(4, 2, 1)]


def test_a_click_between_others_is_found(spark):
    around = [("click", 0), ("view", 2), ("purchase", 6), ("click", 9)]
    steps = [("a", *s) for s in around] + [("b", *s) for s in [*around, ("click", 4), ("click", 4)]]
    assert funnel(spark, steps) == [(2, 2, 1)]


def test_old_steps_do_not_count(spark):
    assert funnel(spark, [("a", "view", -31 * DAY_MS), ("a", "click", 0)]) == []


def test_shared_users_against_all_pairs(spark):
    rng = random.Random(4)
    seen = [("x" if s % 3 else None, s, f"u{u}") for u in range(25) for s in rng.sample(range(60), rng.choice([1, 3, 40]))]
    counts = Counter()
    for user in {u for *_, u in seen}:
        mine = sorted({(t is not None, t or "", i) for t, i, u in seen if u == user})
        counts.update(combinations(mine, 2))
    events = spark.createDataFrame([(*s, "view", DEFAULT_AS_OF_MS) for s in seen + seen[:50]], EVENT)
    found = {tuple((s.type is not None, s.type or "", s.id) for s in (r.a, r.b)): r.shared_users
             for r in subjects.shared_users(events, piece_subjects=5).collect()}
    assert found == counts


def test_pairs_of_active_users_are_not_shuffled(spark):
    rng = random.Random(5)
    seen = {(rng.choice([None, "x", "y"]), rng.randrange(30), f"u{u}") for u in range(20) for _ in range(rng.choice([1, 4, 50]))}
    related = subjects.related_subjects(spark.createDataFrame([(*s, "view", DEFAULT_AS_OF_MS) for s in seen], EVENT), DEFAULT_AS_OF_MS, k=4)
    users = {}
    for kind, no, user in seen:
        users.setdefault((kind is not None, kind or "", no), set()).add(user)
    expected = set()
    for one in users:
        shared = sorted((-len(users[one] & users[other]), other) for other in users if other != one and users[one] & users[other])
        expected |= {(one, rank, other, -n) for rank, (n, other) in enumerate(shared[:4], 1)}
    key = lambda kind, no: (kind is not None, kind or "", no)
    assert {(key(*r[:2]), r[2], key(*r[3:5]), r[5]) for r in related.collect()} == expected
    assert "explode(_b" not in related._jdf.queryExecution().optimizedPlan().toString()
