"""Mixing corpus sources to target weights by Pareto order sampling.

Each source gets a target of words.  A document's expected number of copies follows from
its source's target and leans towards fuller documents.  The whole part of that number is
allocated for certain.  The fractional part is an inclusion probability: documents are
ranked by the odds of a uniform draw divided by the odds of inclusion, and those ranked
first are taken until the source's target is reached.

Everything runs on built-in expressions.  The ranking works on a few numbers per document
and is spread over range partitions, so one dominant source is no bottleneck; what remains
of it is one row per source with the last rank taken, by which texts are then selected
without being shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.words import packed
from saleslake.operators.ordered import materialise, ordered_scan

FEW_SOURCES = 100_000


def n_words(text: str) -> Column:
    """Number of runs between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def uniform_draw(doc_id: str, text: str) -> Column:
    """A number strictly between 0 and 1 that depends only on the document."""
    return (F.shiftrightunsigned(F.xxhash64(doc_id, text), 12) + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order (null last) take ``weights`` in turn and share the size of
    all.  No target exceeds ``most`` times its source's size; what is cut off goes to the
    others by weight.  In order of the share at which sources are cut, the final share per
    unit of weight is the largest one found when the sources before have been cut.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.select("*", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"),
                            (F.col("source_size") * F.lit(most)).alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size",
                    F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target"), "fullness"))


def _expected(rows: DataFrame, emphasis: float, most: float) -> DataFrame:
    """Adds the certain ``copies`` and the Pareto ``rank`` (null: no chance) from the source's columns.

    Expected copies average, by size, to the source's ratio of target to size, and stay within 0 and ``most``.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    lean = (fullness(F.col("size")) - F.col("fullness")) * emphasis * F.least(ratio, most - ratio)
    expected = F.greatest(F.lit(0.0), F.least(F.lit(most), ratio + lean))
    chance = F.col("expected") - F.col("copies")
    odds = F.col("draw") / (1 - F.col("draw"))
    return (rows.withColumn("expected", expected).withColumn("copies", F.floor("expected"))
            .withColumn("rank", F.when(chance > 0, odds * (1 - chance) / chance)).drop("expected"))


def fullness(size: Column, half: int = 256) -> Column:
    """0 for an empty document, 0.5 at ``half`` words, towards 1 beyond."""
    return size / (size + F.lit(float(half)))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    few = sources.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES
    named = sources.withColumnRenamed("source", "of_source")
    return rows.join(F.broadcast(named) if few else named,
                     F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")


def mixing_plan(sized: DataFrame, emphasis: float = 0.5, most: float = 3.0) -> DataFrame:
    """One row per source: its size, target, mean fullness and the last rank taken (``cut``).

    Repeated rows share a rank.  ``at_cut`` of the rows with the last rank are taken, null if all are.

    ``sized`` has ``source``, ``size`` and ``draw`` of every document and is read more than once.
    """
    sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.coalesce(F.sum(fullness(F.col("size")) * F.col("size")) / F.nullif(F.sum("size"), F.lit(0)),
                   F.lit(0.0)).alias("fullness"))
    targets = materialise(source_targets(sizes, most=most), "source-targets")
    expected = _expected(_join_sources(sized.select("source", "size", "draw"), targets), emphasis, most)

    ranked = ordered_scan(
        expected.where(F.col("rank").isNotNull()).select("source", "size", "rank", "draw"),
        [F.col("source").asc_nulls_last(), F.col("rank"), F.col("draw"), F.col("size")],
        position=None, running={"words": ("sum", "size")}, label="pareto-order")
    ranked = ranked.withColumn("before", F.col("words") - F.col("size"))
    certain = expected.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("certain"))
    starts = ranked.groupBy("source").agg(F.min("before").alias("start"))
    room = materialise(
        _join_sources(_join_sources(targets, certain), starts)
        .select("source", (F.col("start") + F.col("target") - F.col("certain")).alias("end")), "source-room")
    fits = F.col("before") + F.col("size") / 2 <= F.col("end")
    per_rank = (_join_sources(ranked, room).groupBy("source", "rank")
                .agg(F.count_if(fits).alias("taken"), F.count(F.lit(1)).alias("n")).where("taken > 0"))
    last = F.max(F.struct("rank", F.when(F.col("taken") < F.col("n"), F.col("taken")).alias("at_cut")))
    cuts = per_rank.groupBy("source").agg(last.alias("last")).select("source", F.col("last.rank").alias("cut"), "last.at_cut")
    return materialise(_join_sources(targets, cuts), "mixing-plan")


def with_copies(rows: DataFrame, plan: DataFrame, emphasis: float = 0.5, most: float = 3.0) -> DataFrame:
    """Adds ``copies``, how often the mix takes each row, and its source's size and target."""
    drawn = _expected(_join_sources(rows, plan), emphasis, most)
    shared = F.coalesce((F.col("rank") == F.col("cut")) & F.col("at_cut").isNotNull(), F.lit(False))
    extra = F.coalesce(F.col("rank") <= F.col("cut"), F.lit(False)).cast("bigint")
    taken = drawn.withColumn("copies", F.col("copies") + extra)
    if not plan.where("at_cut IS NOT NULL").isEmpty():
        taken = taken.where(~shared).union(_some_of_equals(drawn.where(shared)))
    return taken.drop("rank", "cut", "at_cut", "fullness")


def _some_of_equals(rows: DataFrame, part: int = 1000) -> DataFrame:
    """Rows that repeat each other at the last rank, ``at_cut`` of each source's with a copy more.

    Which ones doesn't matter, so the rows are counted and then made again, in parts that are spread out.
    """
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy(F.xxhash64(*rows.columns)).rowsBetween(Window.unboundedPreceding, -1)
    first = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(part).cast("bigint")))
    parts = groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("first", first)
    number = F.explode(F.sequence("first", F.least(F.col("first") + part, F.col("n")) - 1))
    made = parts.repartition("source", "first").withColumn("number", number)
    extra = (F.col("before") + F.col("number") < F.col("at_cut")).cast("bigint")
    return made.withColumn("copies", F.col("copies") + extra).select(*rows.columns)


def mix_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """What the mix takes of every row: (``doc_id``, ``size``, ``source_size``, ``target``, ``taken``), in words.

    Null and empty texts have size 0; a null source is a source of its own.  Of rows that repeat
    each other, as many are taken as the target needs.  No document is taken more than three times.
    """
    sized = materialise(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    n_words(text).alias("size"), uniform_draw(doc_id, text).alias("draw")), "sizes")
    return with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, in the columns of ``docs``."""
    measures = [F.col(source).alias("source"), n_words(text).alias("size"), uniform_draw(doc_id, text).alias("draw")]
    plan = mixing_plan(materialise(docs.select(*measures), "sizes"))
    taken = with_copies(docs.select(packed(docs).alias("row"), *measures), plan)
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
