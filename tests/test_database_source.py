"""Options that the database source hands to Spark's JDBC reader, on a reader that only records them."""

import pytest
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from saleslake.sources.catalog import JdbcSource

KEYED = StructType([StructField("sold_on", DateType()), StructField("Sale No", LongType())])


class RecordingSession:
    """Stands in for a session whose database holds one table; its bounds are made up for the test."""

    def __init__(self, schema, bounds):
        self.schema, self.bounds, self.loads = schema, bounds, []
        self.read = self

    def format(self, name):
        assert name == "jdbc"
        return self

    def options(self, **options):
        self.loads.append(options)
        return self

    def load(self):
        return self

    def first(self):
        return self.bounds


def read_options(schema, bounds, table="Sales_Archive", **settings):
    session = RecordingSession(schema, bounds)
    JdbcSource(session, "jdbc:db", {"user": "etl"}, **settings).read(table)
    return session.loads


def test_tables_are_read_in_ranges_of_their_key():
    *_, bounds, read = read_options(KEYED, (5, 2_900, 2_501), rows_per_read=1_000)
    assert bounds["query"] == ('SELECT MIN("Sale No") AS least, MAX("Sale No") AS most, COUNT(*) AS n '
                               'FROM "Sales_Archive"')
    assert read == {"url": "jdbc:db", "user": "etl", "dbtable": '"Sales_Archive"', "partitionColumn": "Sale No",
                    "lowerBound": "5", "upperBound": "2900", "numPartitions": "3"}


@pytest.mark.parametrize("schema, bounds", [
    (StructType([StructField("region", StringType())]), None),
    (KEYED, (None, None, 0)), (KEYED, (None, None, 5_000)), (KEYED, (7, 7, 5_000)), (KEYED, (1, 900, 900))])
def test_small_tables_and_those_without_a_key_are_read_at_once(schema, bounds):
    assert read_options(schema, bounds, 'odd"name', rows_per_read=1_000)[-1] == {
        "url": "jdbc:db", "user": "etl", "dbtable": '"odd""name"'}


def test_given_ranges_are_used_as_they_are():
    given = {"column": "id", "lowerBound": 1, "upperBound": 90, "numPartitions": 4}
    assert read_options(KEYED, None, "sales", partitioning={"sales": given}) == [
        {"url": "jdbc:db", "user": "etl", "dbtable": '"sales"', "partitionColumn": "id", "lowerBound": "1",
         "upperBound": "90", "numPartitions": "4"}]
