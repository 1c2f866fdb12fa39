"""The source database: its table catalog and the tables themselves.

A *source* answers two questions: which tables does a schema hold
(:meth:`catalog`, rows shaped like ``information_schema.tables``) and what rows
does a table hold (:meth:`read`).  :class:`JdbcSource` asks a live database over
JDBC -- executors read ranges of a numeric column in parallel --
and :class:`FolderSource` answers from a folder of Parquet files, for copies of
a database that were already exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from saleslake.sources import fs, tables


def source_table_list(catalog: DataFrame, schema: str = "public") -> DataFrame:
    """Base tables of one schema; schema and type compare exactly (case and blanks count)."""
    return (catalog.where((F.col("table_schema") == schema) & (F.col("table_type") == "BASE TABLE"))
            .select("table_name"))


class JdbcSource:
    """A live database reached over JDBC.

    ``partitioning`` may name the ranges a table is read in:
    ``{table: {"column", "lowerBound", "upperBound", "numPartitions"}}``.  Other tables are
    read in ranges of their first whole-number column, about ``rows_per_read`` rows each.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 partitioning: dict[str, dict] | None = None, rows_per_read: int = 1_000_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.partitioning = partitioning or {}
        self.rows_per_read = rows_per_read

    def _load(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties, **options).load()

    def catalog(self) -> DataFrame:
        return self._load(query="SELECT table_catalog, table_schema, table_name, table_type "
                                "FROM information_schema.tables")

    def read(self, table: str) -> DataFrame:
        """All rows and columns of one table; the quoted name keeps its case."""
        ranges = self.partitioning.get(table) or self._ranges(table)
        return self._load(dbtable=_quoted(table), **{
            "partitionColumn" if key == "column" else key: str(value) for key, value in ranges.items()})

    def _ranges(self, table: str) -> dict:
        """Ranges from the table's own bounds; none without a whole-number column or for a small table.

        Rows outside the bounds, or without a value, belong to the outer ranges, so none is lost.
        """
        whole = [f.name for f in self._load(dbtable=_quoted(table)).schema if isinstance(f.dataType, IntegralType)]
        if not whole:
            return {}
        column = _quoted(whole[0])
        least, most, rows = self._load(
            query=f"SELECT MIN({column}) AS least, MAX({column}) AS most, COUNT(*) AS n FROM {_quoted(table)}").first()
        reads = -(-rows // self.rows_per_read)
        if reads < 2 or least is None or least == most:
            return {}
        return {"column": whole[0], "lowerBound": least, "upperBound": most, "numPartitions": reads}


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


#: Files of the exported database that are not named like their tables.
EXPORTED_AS = {"sales": tables.SALES, "Sales_Archive": "sales_archive"}


class FolderSource:
    """A database exported as ``{folder}/{file}.parquet`` plus a catalog table.

    ``files`` maps a catalog table name to its file name when they differ.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog_table: str = tables.CATALOG,
                 files: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.catalog_table = catalog_table
        self.files = dict(files or {})

    def catalog(self) -> DataFrame:
        return tables.read_table(self.spark, self.folder, self.catalog_table)

    def has(self, table: str) -> bool:
        return fs.exists(self.spark, tables.table_path(self.folder, self.files.get(table, table)))

    def read(self, table: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, self.files.get(table, table))
