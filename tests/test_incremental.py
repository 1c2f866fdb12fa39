"""Marts kept current from snapshot changes equal marts computed afresh."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from saleslake.operators import marts as M
from saleslake.plans.incremental import MEASURES, marts_incremental_refresh, refresh_marts
from saleslake.session import fresh_dir
from saleslake.sources import tables


def replay(changes, days):
    """The marts after each date, from the changes alone."""
    state, after = {}, {}
    for day in days:
        for row in (r for r in changes if r.run_date == day):
            place, values = (row.name, row.key), tuple(row[m] for m in MEASURES)
            assert (row.change == "added") == (place not in state) and state.get(place) != values
            if row.change == "removed":
                del state[place]
                assert values == (None,) * 4
            else:
                state[place] = values
        after[day] = dict(state)
    return after


def test_resumed_and_late_snapshots(spark, sf001):
    snapshots = tables.snapshots(spark, sf001).where("try_cast(id as bigint) % 7 = 0 OR id IS NULL")
    days = sorted(r.run_date for r in snapshots.select("run_date").distinct().collect())
    wanted = Counter(refresh_marts(spark, snapshots, fresh_dir(spark, "at-once")).collect())
    root = fresh_dir(spark, "step-by-step")
    for arrived in (days[:1], days[:2] + days[3:4], days[:4], days, days):  # the third day comes late
        found = Counter(refresh_marts(spark, snapshots.where(F.col("run_date").isin(arrived)), root).collect())
    assert found == wanted
    assert refresh_marts(spark, snapshots.limit(0), fresh_dir(spark, "nothing")).count() == 0
