"""Misspelt names against comparing all pairs."""

import random
from decimal import Decimal

from saleslake.operators.names import misspelt_names


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def digits(name):
    return [c for c in name if c in "0123456789"]


def test_against_all_pairs(spark):
    draw = random.Random(8)
    names = {"".join(draw.choice("aё1 \U0001f600") for _ in range(draw.randint(0, 4))) for _ in range(150)}
    rows = [(name, draw.randint(1, 6), Decimal(i)) for i, name in enumerate(sorted(names))]
    wanted = []
    for name, n, revenue in rows:
        close = [(-m, other) for other, m, _ in rows if m > n and one_edit(name, other) and digits(name) == digits(other)]
        if close:
            wanted.append((name, min(close)[1], n, revenue))
    df = spark.createDataFrame(rows, "canonical_name string, n_rows bigint, total_revenue decimal(31,2)")
    found = sorted(tuple(r) for r in misspelt_names(df).collect())
    assert found == sorted(wanted) and len(found) > 30
    assert misspelt_names(df.limit(0)).count() == 0


def test_forms_are_never_sent_whole_to_every_task(spark):
    rows = [(f"lamp {i} " + "x" * 60, 1, Decimal(1)) for i in range(50)]
    found = misspelt_names(spark.createDataFrame(rows, "canonical_name string, n_rows bigint, total_revenue decimal(31,2)"))
    assert found.collect() == []
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
