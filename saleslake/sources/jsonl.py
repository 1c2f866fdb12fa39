"""JSON Lines: exporting sales rows as records and importing exported records.

Import parses each line with ``try_parse_json`` into a VARIANT, so the JSON type
of every value (integer, decimal, double, string, null) is known without a
Python UDF: a quantity sent as ``"5"`` and one sent as ``5`` are both accepted,
a price sent as text is not, and a line that is not a complete JSON object is
malformed.  Every check is a built-in expression evaluated on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.schema import PRICE_TYPE, SALES_COLUMNS, SALES_SCHEMA
from saleslake.sources.csv import ROWS_PER_FILE

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_MS_PER_DAY = 86_400_000
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896  # 0001-01-01 and 9999-12-31 as days since 1970-01-01


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """One JSON object per row; nulls written as explicit ``null``, dates as ``YYYY-MM-DD``,
    decimals with their scale.

    Every record repeats the column names, so the files are compressed.  A reader takes a compressed
    file in one task; none holds more than ``ROWS_PER_FILE`` records.
    """
    (df.write.mode(mode).option("ignoreNullFields", "false").option("compression", "gzip")
       .option("maxRecordsPerFile", ROWS_PER_FILE)
       .option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8").json(path))
    return path


def read_json_records(spark: SparkSession, path: str, schema=SALES_SCHEMA) -> DataFrame:
    """Reads JSON Lines with an explicit schema; lines that do not fit fail the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd").json(path)


def _kind_of(v: Column, key: str) -> Column:
    """The JSON type of a key: null when absent, ``VOID`` for an explicit null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def _integral(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL)


def typed_record_values(v: Column, kinds: dict[str, Column]) -> dict[str, Column]:
    """The typed sales value of each key (null when absent, null or unfit), given the
    parsed line ``v`` and the JSON type of each key."""
    qty_text = F.try_variant_get(v, "$.quantity", "string")
    date_text = F.try_variant_get(v, "$.sale_date", "string")
    exact_price = F.bround(F.try_variant_get(v, "$.price", "decimal(38,28)"), 2)
    float_price = F.bround(F.try_variant_get(v, "$.price", "double"), 2)
    epoch_day = F.floor(F.try_variant_get(v, "$.sale_date", "bigint") / _MS_PER_DAY)
    out = {
        "id": F.when(_integral(kinds["id"]), F.try_variant_get(v, "$.id", "bigint")),
        "quantity": F.when(_integral(kinds["quantity"]), F.try_variant_get(v, "$.quantity", "int"))
                     .when((kinds["quantity"] == "STRING") & qty_text.rlike(r"^[+-]?[0-9]+\z"),
                           qty_text.try_cast("int")),
        "price": F.when(_integral(kinds["price"]) | kinds["price"].startswith("DECIMAL"),
                        exact_price.try_cast(PRICE_TYPE))
                  .when(kinds["price"].isin("DOUBLE", "FLOAT"), float_price.try_cast(PRICE_TYPE)),
        "sale_date": F.when((kinds["sale_date"] == "STRING")
                            & date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                            date_text.try_cast("date"))
                      .when(_integral(kinds["sale_date"]) & epoch_day.between(_FIRST_DAY, _LAST_DAY),
                            F.date_from_unix_date(epoch_day.try_cast("int"))),
    }
    for c in ("product_name", "category", "region"):
        out[c] = F.when(kinds[c] == "STRING", F.try_variant_get(v, f"$.{c}", "string"))
    return out


def complete_object(line: Column) -> Column:
    """The line as a VARIANT when it is one whole JSON object, else null.

    The parser ignores what follows the first value, so the line is parsed inside an array
    and inside an object: text after the value breaks at least one of them.  An object that
    repeats a key counts as malformed, since its value is not defined.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    value = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))), "$.v", "variant")
    return F.when(listed.isNotNull() & F.schema_of_variant(value).startswith("OBJECT<"), value)


def parse_sales_records(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``t_<column>`` typed values and ``reasons`` (empty when the line loads).

    Reasons are ``malformed`` (not a complete JSON object) or ``type:<column>``
    for a present, non-null value that does not fit its column.

    The work is three projections -- parse the line once, take the JSON type of
    each key once, then type the values -- because the parsed value and the key
    types are each used many times, and Spark keeps an expensive expression
    computed once per row only when it is a column of its own.
    """
    parsed = df.select("*", complete_object(F.col(line)).alias("_v"))
    v = F.col("_v")
    kinded = parsed.select(
        "*", v.isNotNull().alias("_obj"),
        *[_kind_of(v, c).alias(f"_k_{c}") for c in SALES_COLUMNS])
    kinds = {c: F.col(f"_k_{c}") for c in SALES_COLUMNS}
    typed = kinded.select("*", *[F.when(F.col("_obj"), e).alias(f"t_{c}")
                                 for c, e in typed_record_values(v, kinds).items()])
    failures = [F.when((F.coalesce(kinds[c], F.lit("VOID")) != "VOID") & F.col(f"t_{c}").isNull(),
                       F.lit(f"type:{c}")) for c in SALES_COLUMNS]
    reasons = F.when(~F.col("_obj"), F.array(F.lit("malformed"))).otherwise(
        F.filter(F.array(*failures), lambda x: x.isNotNull()))
    helpers = ["_v", "_obj"] + [f"_k_{c}" for c in SALES_COLUMNS]
    return typed.select("*", reasons.alias("reasons")).drop(*helpers)


def with_key_types(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``keys``: the sorted top-level keys (``json_key``) of a line that is one whole JSON
    object, with the ``json_type`` of each.  Null for any other line.

    A repeated key counts with its last value.  Every string in the line gets a leading ``s``
    before the line is parsed as a map of texts, so that the first character of a text tells its
    type.  An object with an unmarked key is put behind the line: text that follows the line's
    own object keeps it from its place.
    """
    no_escaped_quote = F.replace(F.replace(F.col(line), F.lit(r"\\"), F.lit(r"\u005C")),
                                 F.lit(r'\"'), F.lit(r"\u0022"))
    marked = F.regexp_replace(no_escaped_quote, '"([^"]*)"', '"s$1"')
    parsed = df.withColumn("_parsed", F.from_json(
        F.concat(F.lit("["), marked, F.lit(',{"end":null}]')), "array<map<string,string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    whole = F.map_contains_key(F.get("_parsed", F.lit(1)), "end")
    entries = parsed.withColumn("_entries", F.when(whole, F.map_entries(F.get("_parsed", F.lit(0)))))
    names = F.reverse(F.transform("_entries", lambda entry: entry["key"]))
    latest = F.filter("_entries", lambda entry, i: F.array_position(names, entry["key"]) == F.size("_entries") - i)

    def described(entry: Column) -> Column:
        start = F.left(entry["value"], F.lit(1))
        kind = (F.when(start.isNull(), "null").when(start == "s", "string").when(start.isin("t", "f"), "boolean")
                .when(start == "{", "object").when(start == "[", "array").otherwise("number"))
        return F.struct(F.substring(entry["key"], 2, 1 << 30).alias("json_key"), kind.alias("json_type"))

    return entries.withColumn("keys", F.array_sort(F.transform(latest, described))).drop("_parsed", "_entries")


def key_changes(records: DataFrame) -> DataFrame:
    """Per file, top-level key and JSON type: the lines that have it, and whether it is new, kept or
    lost since the file before (``first`` in the first file).

    Files follow each other by name.  A line delivered again (same ``line_id``) counts once.  Lines are counted by
    their whole list of keys, of which there are few, before the lists are taken apart.
    """
    lines = with_key_types(records).select("source_file", "line_id", "keys").distinct()
    # The outer form keeps a null row for lines without keys.  Without it the planner checks the size of every list
    # ahead of the counts, and parses each line anew for every key to do so.
    counts = (lines.groupBy("source_file", "keys").agg(F.count(F.lit(1)).alias("n"))
              .select("source_file", "n", F.inline_outer("keys")).where("json_key IS NOT NULL")
              .groupBy("source_file", "json_key", "json_type").agg(F.sum("n").alias("n")))
    by_name = Window.orderBy("source_file")  # one row per file
    files = records.select("source_file").distinct().select(
        "source_file", F.lead("source_file").over(by_name).alias("next_file"),
        F.lag("source_file").over(by_name).isNull().alias("is_first"))
    here = F.struct("source_file", "is_first", F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before"))
    after = F.struct(F.col("next_file").alias("source_file"), F.lit(False).alias("is_first"),
                     F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before"))
    sides = (counts.join(files, "source_file").select("json_key", "json_type", F.inline(F.array(here, after)))
             .where("source_file IS NOT NULL"))
    change = (F.when(F.max("is_first"), "first").when(F.sum("before") == 0, "new")
              .when(F.sum("now") == 0, "lost").otherwise("kept"))
    return (sides.groupBy("source_file", "json_key", "json_type")
            .agg(F.sum("now").alias("n_lines"), change.alias("change")))
