"""Imported records and appended batches against written-out rows, stops and time zones.

All lines and rows in here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from saleslake.operators.inserts import first_delivery
from saleslake.plans import appends, history
from saleslake.schema import INSERTS_SCHEMA, RECORDS_SCHEMA, SALES_SCHEMA
from saleslake.session import fresh_dir
from saleslake.sources import jsonl, tables
from tests.helpers import rows_equal

RECORDS = [
    ('{"id": 1, "price": 2.34500000000001}', {"id": 1, "price": Decimal("2.35")}),
    ('{"id": 2, "price": 2.345}', {"id": 2, "price": Decimal("2.34")}),
    (' {"id": 3, "promo_code": {"a": [1]}} ', {"id": 3}),
    ('{"id": 1} trailing', ["malformed"]),
    ('{"id": 1}{"id": 2}', ["malformed"]),
    ('{"id": 1}, {"id": 2}', ["malformed"]),
    ('{"id": 1}, "x": 2', ["malformed"]),
    ('{"id": 1}} {', ["malformed"]),
    ('{"id": 1}] [', ["malformed"]),
    ('[{"id": 1}]', ["malformed"]),
    ("", ["malformed"]),
    ('{"id": 4, "sale_date": 9000000000000000000}', ["type:sale_date"]),
    ('{"id": 4, "sale_date": -9000000000000000000}', ["type:sale_date"]),
    ('{"id": 5, "sale_date": 253402300799999}', {"id": 5, "sale_date": dt.date(9999, 12, 31)}),
    ('{"id": 6, "sale_date": -1}', {"id": 6, "sale_date": dt.date(1969, 12, 31)}),
    ('{"id": 7, "sale_date": "2024-01-02\\n"}', ["type:sale_date"]),
    ('{"id": 8, "quantity": "5\\n"}', ["type:quantity"]),
    ('{"id": 9, "quantity": "-5", "region": "\\u0401"}', {"id": 9, "quantity": -5, "region": "Ё"}),
    ('{"id": "9", "price": "1"}', ["type:id", "type:price"]),
]


def test_keys_of_lines_against_written_out_types(spark):
    escapes = '{"q": "' + '\\\\\\"' * 20_000 + '"}'
    lines = {
        '{"b": "5", "a": 5, "c": -1.5e3, "d": true, "e": null, "f": {"x": {"y": 1, "y": 2}}, "g": [{}], "h": ""}':
            "a number, b string, c number, d boolean, e null, f object, g array, h string",
        '{"a": "x", "b": 1, "a": [1]}': "a array, b number",
        r'{"k\u0065y": "t", "a\"b\\": "{", "": false}': ' boolean, a"b\\ string, key string',
        " {} ": "", escapes: "q string",
        **dict.fromkeys(["", "null", "5", '"x"', "[]", '[{"a": 1}]', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}',
                         '{"a": 1}] [', '{"a": 1}, {"end": null}]', '{"a": 1}}', '{"a": "', "{'a': 1}", '{"a": NaN}',
                         '{"a": 1', '{"a": 1},', "{a: 1}"]),
    }
    rows = jsonl.with_key_types(spark.createDataFrame([(line,) for line in lines], "line string")).collect()
    for row in rows:
        found = None if row["keys"] is None else ", ".join(f"{k.json_key} {k.json_type}" for k in row["keys"])
        assert found == lines[row.line], row.line[:80]


def test_changes_of_keys_between_files(spark):
    lines = [(1, "a", '{"id": 1}'), (1, "a", '{"id": 1}'), (2, "a", '{"id": 2, "promo": 1}'), (3, "b", "broken"),
             (4, "c", '{"id": "4"}'), (5, "d", '{"id": "5"}')]
    rows = jsonl.key_changes(spark.createDataFrame(lines, RECORDS_SCHEMA)).collect()
    assert sorted(tuple(row) for row in rows) == [
        ("a", "id", "number", 2, "first"), ("a", "promo", "number", 1, "first"), ("b", "id", "number", 0, "lost"),
        ("b", "promo", "number", 0, "lost"), ("c", "id", "string", 1, "new"), ("d", "id", "string", 1, "kept")]


def test_lines_are_parsed_once_for_their_keys(spark):
    changes = jsonl.key_changes(spark.createDataFrame([(1, "a", '{"id": 1}')], RECORDS_SCHEMA))
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def _line(batch, line, at, quantity=1):
    return (batch, line, at, "North", "2025-01-01", 1.5, quantity, "Tools", "Widget")


@pytest.fixture(params=["America/New_York", "Europe/Moscow"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_first_delivery_in_other_time_zones(spark, zone):
    """02:30 does not exist on the day the clocks change in New York."""
    early, late = dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 30)
    rows = [_line(1, 1, early, 5), _line(1, 1, late, 6), _line(1, 2, early, 7), _line(1, 2, early, 8)]
    first, conflicts = first_delivery(spark.createDataFrame(rows, INSERTS_SCHEMA))
    assert [(r.line_no, r.loaded_at, r.quantity) for r in first.collect()] == [(1, early, 5)]
    assert sorted((r.line_no, r.quantity) for r in conflicts.collect()) == [(2, 7), (2, 8)]


def _once(spark, name, location, state, inserts):
    seed = spark.createDataFrame([(i, "p", "c", 1, Decimal("1.00"), None, "r") for i in (3, 8)], SALES_SCHEMA)
    appends.create_sales_table(spark, name, location, seed)
    rows = appends.append_exactly_once(spark, name, inserts, state).collect()
    return sorted((r.batch_id, r.line_no, r.id) for r in rows), sorted(r.id for r in spark.table(name).collect())


@pytest.mark.parametrize("stop", ["seeded", "created", "ledger", "midway"])
def test_appends_finish_after_a_stop_anywhere(spark, monkeypatch, stop):
    at = dt.datetime(2025, 1, 1)
    inserts = spark.createDataFrame([_line(b, n, at + dt.timedelta(hours=b)) for b in (1, 2) for n in (1, 2, 3)],
                                    INSERTS_SCHEMA)
    name, location, state = f"stopped_{stop}", fresh_dir(spark, "stop-table"), fresh_dir(spark, "stop-state")
    append = appends.append_by_name

    def stopping(session, table, rows):
        if stop == "midway":
            append(session, table, rows.where("id % 2 = 0"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if stop == "seeded":
            patch.setattr(appends, "_sql_type", lambda _: (_ for _ in ()).throw(InterruptedError))
        elif stop == "created":
            patch.setattr(appends, "first_delivery", lambda _: (_ for _ in ()).throw(InterruptedError))
        else:
            patch.setattr(appends, "append_by_name", stopping)
        _once(spark, name, location, state, inserts)
    wanted = [(b, n, 8 + 3 * (b - 1) + n) for b in (1, 2) for n in (1, 2, 3)]
    for _ in range(2):
        assert _once(spark, name, location, state, inserts) == (wanted, [3, 8, *range(9, 15)])
    spark.sql(f"DROP TABLE {name}")


def test_late_snapshots_are_merged_in_their_place(spark, odd_dir):
    rows = tables.snapshots(spark, odd_dir)
    days = [r.run_date for r in rows.select("run_date").distinct().orderBy("run_date").collect()]
    for merge in (history.merge_current, history.merge_history):
        late, clean = fresh_dir(spark, "late"), fresh_dir(spark, "clean")
        merge(spark, rows.where(rows.run_date == days[0]), late)
        merge(spark, rows.where(rows.run_date.isin(days[0], days[2])), late)
        rows_equal(merge(spark, rows, late).collect(), merge(spark, rows, clean).collect())
        rows_equal(merge(spark, rows, late).collect(), merge(spark, rows, clean).collect())
