"""Every query that has reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from saleslake.plans.reference_sql import reference_sql, reference_sql_names
from saleslake.plans import registry
from tests.helpers import duck, rows_equal

NAMES = reference_sql_names()
ORDERED = {"sales_by_category", "sales_by_region", "top_products", "daily_trend"}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = registry.QUERIES[name](spark, folder)
    expected = duck(folder).execute(reference_sql(name)).fetchall()
    got = df.collect()
    rows_equal(got, expected, ordered=name in ORDERED)
