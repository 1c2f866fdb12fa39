"""Approximate, sampled and learned queries, checked against brute-force answers."""

import math
import statistics
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from saleslake.operators.sketches import sampled_revenue_by_category
from saleslake.plans import analytics, quality
from saleslake.schema import SALES_SCHEMA
from saleslake.sources import tables
from tests.helpers import duck


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_within_bound(spark, folder):
    got = {r.region: r for r in analytics.approx_distinct_products_by_region(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT region, COUNT(*), COUNT(DISTINCT product_name) FROM shop_sales "
        "WHERE region IS NOT NULL GROUP BY region").fetchall()
    assert set(got) == {r[0] for r in exact}
    for region, n, d in exact:
        assert got[region].n_rows == n
        assert abs(got[region].approx_products - d) <= 0.05 * d


def test_quantiles_rank_error(spark, folder):
    got = analytics.approx_price_quantiles_by_category(spark, folder).collect()
    prices = defaultdict(list)
    for cat, price in duck(folder).execute(
            "SELECT category, price FROM shop_sales WHERE category IS NOT NULL AND price IS NOT NULL").fetchall():
        prices[cat].append(price)
    assert {r.category for r in got} == set(prices)
    for r in got:
        values = prices[r.category]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_heavy_products_thresholds(spark, folder):
    got = {r.product_name: r for r in analytics.approx_heavy_products(spark, folder).collect()}
    counts = Counter(n for (n,) in duck(folder).execute(
        "SELECT product_name FROM shop_sales WHERE product_name IS NOT NULL").fetchall())
    total = sum(counts.values())
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.005 * total:
            assert name not in got
    for name, r in got.items():
        assert abs(r.approx_rows - counts[name]) <= 0.001 * total
        assert math.isclose(r.share, r.approx_rows / total)


def test_kmeans_is_converged(spark, folder):
    rows = analytics.product_segments_kmeans(spark, folder).collect()
    segs = defaultdict(list)
    for r in rows:
        segs[r.segment].append((r.f_rows, r.f_price))
    assert sorted(segs) == [0, 1, 2, 3]
    centers = {s: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for s, v in segs.items()}
    for r in rows:
        d = {s: (r.f_rows - c[0]) ** 2 + (r.f_price - c[1]) ** 2 for s, c in centers.items()}
        assert d[r.segment] <= min(d.values()) * (1 + 1e-9) + 1e-12


def test_category_prediction_quality(spark, folder):
    got = {r.product_name: r.predicted_category for r in analytics.category_from_name(spark, folder).collect()}
    con = duck(folder)
    targets = {n for (n,) in con.execute(
        "SELECT DISTINCT product_name FROM shop_sales WHERE category IS NULL AND product_name IS NOT NULL").fetchall()}
    assert set(got) == targets
    votes = con.execute(
        "SELECT product_name, lower(trim(nfc_normalize(category))) AS l, COUNT(*) FROM shop_sales "
        "WHERE category IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL").fetchall()
    best = defaultdict(Counter)
    for name, label, n in votes:
        best[name][label] += n
    labels = {lab for c in best.values() for lab in c}
    assert set(got.values()) <= labels
    judged = [n for n in got if n in best]
    good = sum(got[n] == best[n].most_common(1)[0][0] or
               best[n][got[n]] == best[n].most_common(1)[0][1] for n in judged)
    assert not judged or good >= 0.95 * len(judged)


def test_forecast_covers_horizon(spark, folder):
    rows = analytics.daily_revenue_forecast(spark, folder).collect()
    per_cat = Counter(r.category for r in rows)
    assert per_cat and set(per_cat.values()) == {14}
    assert all(r.forecast_revenue is not None for r in rows)


def test_sampled_revenue_is_unbiased_with_its_stated_error(spark):
    """Over many samples of made-up sales, estimates centre on the exact revenue and spread as they state."""
    rows = [(i, "p", "ab"[i % 2], 1 + i % 7, Decimal(i % 50), None, "r") for i in range(3000)]
    sales = spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).cache()
    exact = {c: float(sum(q * p for *_, k, q, p, _, _ in rows if k == c)) for c in "ab"}
    runs = [{r.category: r for r in sampled_revenue_by_category(sales, 0.2, seed).collect()} for seed in range(40)]
    for c in "ab":
        estimates, errors = [run[c].estimated_revenue for run in runs], [run[c].standard_error for run in runs]
        assert abs(statistics.mean(estimates) - exact[c]) < 4 * statistics.mean(errors) / math.sqrt(len(runs))
        assert 0.6 < statistics.stdev(estimates) / statistics.mean(errors) < 1.5
        assert all(run[c].estimated_rows == 5 * run[c].sampled_rows for run in runs)


def test_price_anomalies_against_sorted_prices(spark, folder):
    sales = [tuple(r) for r in tables.sales(spark, folder).collect()]
    by_product, by_category = defaultdict(list), defaultdict(list)
    for _, name, category, _, price, *_ in sales:
        if price is not None:
            by_product[name].append(price)
            by_category[category].append(price)
    wanted = Counter()
    for row in sales:
        _, name, category, _, price, *_ = row
        if price is None:
            continue
        own = by_product[name] if name is not None and len(by_product[name]) >= 3 else by_category[category]
        median = sorted(own)[(len(own) - 1) // 2] if own is by_product[name] or category is not None else None
        ratio = float(price) / float(median) if median else None
        reasons = (["zero_price"] * (price == 0) + ["placeholder_price"] * (price == Decimal("99999999.99"))
                   + ["off_scale"] * bool(price > 0 and ratio is not None and (ratio >= 10 or ratio <= 0.1)))
        if reasons:
            wanted[row, tuple(reasons)] += 1
    found = Counter((tuple(r)[:7], tuple(r.reasons)) for r in analytics.price_anomaly_rows(spark, folder).collect())
    assert found == wanted and wanted


def test_canonical_names_merge_all_spellings(spark, folder):
    spellings, rows, revenue = defaultdict(set), Counter(), defaultdict(Decimal)
    for r in tables.sales(spark, folder).where("product_name IS NOT NULL").collect():
        name = " ".join(unicodedata.normalize("NFC", r.product_name).split()).lower()
        spellings[name].add(r.product_name)
        rows[name] += 1
        revenue[name] += (r.quantity or 0) * (r.price or 0)
    found = {r.canonical_name: tuple(r)[1:] for r in quality.product_name_canonical(spark, folder).collect()}
    assert found == {name: (len(spellings[name]), rows[name], revenue[name]) for name in rows}
    assert any(len(own) > 1 for own in spellings.values())
