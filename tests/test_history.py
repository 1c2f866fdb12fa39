"""Keyed tables from snapshots and insert appends, against brute-force models."""

import datetime as dt
from collections import defaultdict

import pytest

from saleslake.plans import appends
from saleslake.plans.reference_sql import reference_sql
from saleslake.session import fresh_dir
from tests.helpers import duck, rows_equal

VALUES = ["product_name", "category", "quantity", "price", "sale_date", "region"]


def _parsed_snapshot_rows(folder):
    """(run_date, id, values, ok) per snapshot row, parsed by the reference SQL rules."""
    sql = reference_sql("type_contract_audit")
    body = sql[:sql.index("SELECT run_date, column_name")]
    query = body + """SELECT run_date, t_id, product_name, category, t_quantity, t_price, t_sale_date, region,
                             NOT (bad_id OR bad_quantity OR bad_price OR bad_sale_date) AS ok FROM f"""
    return duck(folder).execute(query).fetchall()


def _held(folder):
    per = defaultdict(lambda: {"rows": set(), "bad": False})
    for run_date, id_, *vals, ok in _parsed_snapshot_rows(folder):
        if id_ is None:
            continue
        entry = per[(run_date, id_)]
        entry["rows"].add(tuple(vals))
        entry["bad"] |= not ok
    held = defaultdict(dict)
    for (day, id_), e in per.items():
        if not e["bad"] and len(e["rows"]) == 1:
            held[day][id_] = next(iter(e["rows"]))
    days = sorted({d for d, _ in per})
    return days, held


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_inserts_append_numbering(spark, folder):
    got = appends.sales_inserts_append(spark, folder).collect()
    con = duck(folder)
    n, max_id = con.execute("SELECT (SELECT COUNT(*) FROM sales_inserts), (SELECT MAX(id) FROM shop_sales)").fetchone()
    assert sorted(r.id for r in got) == list(range(max_id + 1, max_id + n + 1))
    ordered = con.execute("""SELECT product_name, category, CAST(quantity AS INTEGER), CAST(price AS DECIMAL(10,2)),
                                    TRY_CAST(sale_date AS DATE), region FROM sales_inserts
                             ORDER BY loaded_at, batch_id, line_no""").fetchall()
    by_id = sorted(got, key=lambda r: r.id)
    rows_equal([tuple(r)[1:] for r in by_id], ordered, ordered=True)


def test_inserts_exactly_once_and_rerun(spark, folder):
    name = f"sales_once_{abs(hash(folder)) % 10**8}"
    location = fresh_dir(spark, "test-once-table")
    state = fresh_dir(spark, "test-once-state")
    first = appends.sales_inserts_exactly_once(spark, folder, table=name, location=location, state_dir=state)
    rows = first.collect()
    con = duck(folder)
    lines = con.execute("""
        WITH f AS (SELECT batch_id, line_no, MIN(loaded_at) AS t FROM sales_inserts GROUP BY ALL),
        c AS (SELECT s.batch_id, s.line_no, COUNT(DISTINCT (s.region, s.sale_date, s.price, s.quantity, s.category, s.product_name)) AS k
              FROM sales_inserts s JOIN f ON s.batch_id = f.batch_id AND s.line_no = f.line_no AND s.loaded_at = f.t
              GROUP BY ALL)
        SELECT COUNT(*) FROM c WHERE k = 1""").fetchone()[0]
    assert len(rows) == lines
    assert len({(r.batch_id, r.line_no) for r in rows}) == len(rows)
    max_id = con.execute("SELECT MAX(id) FROM shop_sales").fetchone()[0]
    by_order = sorted(rows, key=lambda r: (r.loaded_at, r.batch_id, r.line_no))
    assert [r.id for r in by_order] == list(range(max_id + 1, max_id + len(rows) + 1))
    table_rows = spark.table(name).count()
    again = appends.sales_inserts_exactly_once(spark, folder, table=name, location=location, state_dir=state)
    assert sorted((r.batch_id, r.line_no, r.id) for r in again.collect()) == \
        sorted((r.batch_id, r.line_no, r.id) for r in rows)
    assert spark.table(name).count() == table_rows
