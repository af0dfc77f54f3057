"""Reach, retention by first month and people behind visitor keys, against values written by hand or counted in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from reelhouse.operators import people, reach

SESSIONS = "media_id string, visitor_key string, received_at timestamp"


def test_rolling_reach_equals_counting_each_window(spark):
    pick = random.Random(5)
    start = dt.datetime(2026, 1, 1, 23, 30)
    rows = [(pick.choice("ab"), pick.choice(["", "v1", "v2", "v3", "v4"]), start + dt.timedelta(days=pick.choice([0, 1, 2, 9, 10, 40, 44]))) for _ in range(30)]
    rows += rows[:5] + [("c", "v9", start), ("a", "v1", None)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in reach.rolling_reach(spark.createDataFrame(rows, SESSIONS)).collect()}
    expected = {}
    for media in ("a", "b", "c", None):
        seen = {(v, at.date()) for m, v, at in rows if at and media in (m, None)}
        day, last = min(d for _, d in seen), max(d for _, d in seen)
        while day <= last:
            expected[media, day] = tuple(len({v for v, d in seen if 0 <= (day - d).days < n}) for n in (1, 7, 28))
            day += dt.timedelta(days=1)
    assert got == expected


def test_visitors_may_skip_months_and_return(spark):
    rows = [("m", "v1", dt.datetime(2026, 1, 31)), ("n", "v1", dt.datetime(2026, 3, 1)), ("m", "", dt.datetime(2026, 1, 2)), ("m", "v2", dt.datetime(2026, 3, 5)), ("m", "v3", None)]
    got = reach.visitor_retention_cohorts(spark.createDataFrame(rows, SESSIONS)).orderBy("cohort_month", "months_later").collect()
    january, march = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    assert [tuple(r) for r in got] == [(january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5), (march, 0, 1, 1, 1.0)]


def test_people_are_linked_through_chains_of_emails(spark):
    """Addresses are made up for the test."""
    events = [("v5", "a@x.test"), ("v4", " A@X.test "), ("v4", "b@x.test"), ("v9", None), ("v8", " "), ("v7", ""), ("", "a@x.test"), (None, "b@x.test")]
    visitors = [("v3", "B@x.test"), ("v3", "c@x.test"), ("v1", "c@x.test"), ("v6", "d@x.test"), ("v5", "a@x.test")]
    schema = "visitor_key string, email string"
    got = people.resolve_people(spark.createDataFrame(events, schema), spark.createDataFrame(visitors, schema)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {**{k: ("v1", 4) for k in ("v1", "v3", "v4", "v5")}, **{k: (k, 1) for k in ("v6", "v7", "v8", "v9")}}
    assert len(got) == 8
