"""Streaming jobs: results after restarts and replayed batches equal brute-force answers.

Landing files are written in two phases; the query runs to the end of the first
phase, stops, and a restart picks up the second.  A crash between a batch's
write and its commit is simulated by removing the last commit marker, so the
restart replays that batch.
"""

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from saleslake.schema import INSERTS_SCHEMA, LAKE_OBJECTS_SCHEMA, RECORDS_SCHEMA, SNAPSHOT_TEXT_SCHEMA
from saleslake.session import fresh_dir
from saleslake.streaming import jobs
from tests.helpers import rows_equal

T0 = dt.datetime(2025, 1, 1, 8, 0)


def _insert(batch, line, minutes, sale_date, price, quantity, category, region="North"):
    return (batch, line, T0 + dt.timedelta(minutes=minutes), region, sale_date, price, quantity,
            category, "Widget")


# Made-up insert lines: nulls, a price beyond DECIMAL(10,2), unparseable and
# years-old sale dates, and batch 2 delivered twice.
INSERT_PHASES = [
    [
        [_insert(1, 1, 0, "2024-12-30", 10.5, 2, "Tools"),
         _insert(1, 2, 1, "2024-12-31", 3.25, None, "Tools"),
         _insert(1, 3, 2, "2024-12-31", None, 4, "Garden")],
        [_insert(2, 1, 10, "2023-01-05", 100.0, 1, "Garden"),
         _insert(2, 2, 11, "2024-12-31 10:00:00", 7.0, 3, None),
         _insert(2, 3, 12, "2024-02-30", 1.0, 1, "Tools")],
    ],
    [
        [_insert(2, 1, 30, "2023-01-05", 100.0, 1, "Garden"),
         _insert(2, 2, 31, "2024-12-31 10:00:00", 7.0, 3, None),
         _insert(2, 3, 32, "2024-02-30", 1.0, 1, "Tools")],
        [_insert(3, 1, 40, "2025-01-01", 1e12, 5, "Tools"),
         _insert(3, 2, 41, None, 2.5, -2, "Garden"),
         _insert(3, 3, 42, "2025-01-01", 0.0, 9, "Tools"),
         _insert(3, 3, 42, "2025-01-01", 0.0, 9, "Tools")],
    ],
]


def _land(spark, landing, files, schema):
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination(300)
    assert query.exception() is None


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run_phases(spark, start, phases, schema, crash=True):
    """Lands each phase and runs the query to the end of it; simulates a crash
    after the first phase so that the restart replays its last batch."""
    landing, checkpoint, out = (fresh_dir(spark, n) for n in ("landing", "checkpoint", "out"))
    for i, files in enumerate(phases):
        _land(spark, landing, files, schema)
        _run(start(landing, checkpoint, out))
        if crash and i == 0:
            _drop_last_commit(checkpoint)
    return out


def _price(p):
    if p is None:
        return None
    d = Decimal(repr(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("100000000") else None


def _day(text):
    if text is None or len(text) != 10:
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _all_inserts():
    return [r for phase in INSERT_PHASES for f in phase for r in f]


def test_category_totals_survive_restart(spark):
    out = _run_phases(spark, lambda lnd, ck, o: jobs.insert_category_totals(spark, lnd, ck, o),
                      INSERT_PHASES, INSERTS_SCHEMA)
    expected = defaultdict(lambda: [0, Decimal("0.00"), 0])
    for r in _all_inserts():
        cat, qty, price = r[7], r[6], _price(r[5])
        if cat is None:
            continue
        e = expected[cat]
        e[0] += qty or 0
        if qty is not None and price is not None:
            e[1] += qty * price
        e[2] += 1
    got = jobs.latest_complete_result(spark, out)
    assert got.columns == ["category", "total_quantity", "total_revenue", "n_rows"]
    rows_equal(got.collect(), [(k, *v) for k, v in expected.items()])


def test_daily_trend_keeps_late_rows(spark):
    out = _run_phases(spark, lambda lnd, ck, o: jobs.insert_daily_trend(spark, lnd, ck, o),
                      INSERT_PHASES, INSERTS_SCHEMA)
    expected = defaultdict(lambda: [Decimal("0.00"), 0])
    for r in _all_inserts():
        day, qty, price = _day(r[4]), r[6], _price(r[5])
        if day is None:
            continue
        if qty is not None and price is not None:
            expected[day][0] += qty * price
        expected[day][1] += 1
    got = jobs.latest_complete_result(spark, out).collect()
    assert dt.date(2023, 1, 5) in {r.sale_date for r in got}
    rows_equal(got, [(k, *v) for k, v in expected.items()])


def test_watermark_finalises_days_once_and_drops_late_rows(spark):
    # Phase one moves the watermark to 2025-01-01 minus one day; phase two holds
    # a row for a long-finalised day, which must be dropped, and a row inside
    # the allowance, which must be counted.
    day_rows = [
        [[_insert(1, 1, 0, "2024-12-01", 1.0, 1, "Tools")],
         [_insert(2, 1, 5, "2025-01-01", 2.0, 1, "Tools")]],
        [[_insert(3, 1, 10, "2024-12-01", 5.0, 1, "Tools"),
          _insert(3, 2, 11, "2024-12-31", 3.0, 1, "Tools")],
         [_insert(4, 1, 20, "2025-01-10", 4.0, 1, "Tools")]],
    ]
    out = _run_phases(spark, lambda lnd, ck, o: jobs.watermarked_daily_trend(spark, lnd, ck, o, "1 day"),
                      day_rows, INSERTS_SCHEMA, crash=False)
    got = sorted(jobs.appended_result(spark, out).collect())
    assert [(r.sale_date, r.total_revenue, r.n_rows) for r in got] == [
        (dt.date(2024, 12, 1), Decimal("1.00"), 1),
        (dt.date(2024, 12, 31), Decimal("3.00"), 1),
        (dt.date(2025, 1, 1), Decimal("2.00"), 1),
    ]


# Made-up export lines: valid rows, a malformed line, a value that does not fit,
# an epoch-millisecond date, an unknown key and a repeated line.
def _line(i, text, source="export-1.jsonl"):
    return (i, source, text)


RECORD_PHASES = [
    [
        [_line(1, json.dumps({"id": 1, "product_name": "Чай", "category": "Food", "quantity": 2,
                              "price": 3.455, "sale_date": "2024-05-01", "region": "North"})),
         _line(2, '{"id": 2, "product_name": "broken"'),
         _line(3, json.dumps({"id": 3, "quantity": "+7", "price": 1, "sale_date": 1714521600000,
                              "promo_code": "X"}))],
        [_line(4, json.dumps({"id": 4, "quantity": 2147483648, "price": 1.0}), "export-2.jsonl"),
         _line(5, json.dumps({"id": 5, "product_name": None, "price": 99999999.99}), "export-2.jsonl")],
    ],
    [
        [_line(5, json.dumps({"id": 5, "product_name": None, "price": 99999999.99}), "export-2.jsonl"),
         _line(6, "[1, 2]", "export-2.jsonl")],
        [_line(7, json.dumps({"id": 7, "sale_date": "2024-02-30"}), "export-3.jsonl"),
         _line(8, json.dumps({"id": 8, "region": "South", "quantity": -3}), "export-3.jsonl")],
    ],
]


def _obj(key, minutes):
    return (key, 10, T0 + dt.timedelta(minutes=minutes), "etag", "STANDARD")


def _snapshot_rows():
    rows = []
    for day, n in ((dt.date(2025, 1, 6), 3), (dt.date(2025, 1, 7), 4)):
        for i in range(1, n + 1):
            rows.append((day, str(i), f"Item {i % 2}", "Tools", str(i), "10.00", "2025-01-05", "North"))
    rows.append((dt.date(2025, 1, 7), "9", "Bad", "Tools", "NA", "1.00", "2025-01-05", "North"))
    return rows
