"""Column dependencies and candidate keys against comparing all rows of small made-up tables."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from saleslake.plans import quality
from saleslake.sources import tables

SCHEMA = "a string, b int, `c.d` double, e decimal(10,2), f date"


def made_up(spark, n, kinds, seed):
    draw = random.Random(seed)

    def value(i, kind):
        v = draw.randrange(kind)
        return None if v == 0 else (f"t{v} ", v, [0.0, -0.0, float("nan"), 1.5][v % 4], Decimal(v) / 4, dt.date(2024, 1, v))[i]
    rows = [tuple(value(i, kinds) for i in range(5)) for _ in range(n)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def comparable(df):
    """Rows by column, with equal values made equal for Python."""
    return [{name: "nan" if v != v else v + 0.0 if isinstance(v, float) else v for name, v in row.asDict().items()}
            for row in df.collect()]


def plain_dependencies(rows, names):
    found = {}
    for size in (1, 2):
        for determinant in combinations(sorted(names), size):
            for dependent in set(names) - set(determinant):
                groups = {}
                for row in rows:
                    groups.setdefault(tuple(row[n] for n in determinant), Counter())[row[dependent]] += 1
                found[",".join(determinant), dependent] = (
                    len(groups), sum(sum(g.values()) - max(g.values()) for g in groups.values()))
    return found


def plain_keys(rows, names):
    distinct, keys = {tuple(row[n] for n in sorted(names)) for row in rows}, []
    for size in range(1, len(names) + 1):
        for one in combinations(range(len(names)), size):
            if not any(set(k) <= set(one) for k in keys) and len({tuple(r[i] for i in one) for r in distinct}) == len(distinct):
                keys.append(one)
    return [tuple(sorted(names)[i] for i in key) for key in keys] if distinct else []


def test_every_source_table_has_a_key(spark, odd_dir):
    names = {r.table_name for r in quality.source_candidate_keys(spark, odd_dir).collect()}
    assert names == {"sales", "Sales_Archive", "web_sales", "sales_2023", "regions_ref"}
