"""Probable misspellings among canonical product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.operators.ordered import materialise


def _without_one(name: str) -> Column:
    """Hashes of the text itself and of every text made by removing one of its characters, each once."""
    places = F.sequence(F.lit(1), F.char_length(name))
    shorter = F.transform(places, lambda at: F.xxhash64(F.concat(F.substring(F.col(name), F.lit(1), at - 1),
                                                                 F.substring(F.col(name), at + 1, F.char_length(name)))))
    whole = F.xxhash64(name)
    return F.array_distinct(F.when(F.col(name) == "", F.array(whole)).otherwise(F.array_append(shorter, whole)))


def misspelt_names(names: DataFrame) -> DataFrame:
    """Names (``canonical_name``, ``n_rows``, ``total_revenue``) with a close name that has more rows.

    Two names are close if inserting, removing or replacing one character turns one into the other
    and both hold the same digits in the same order.  Such names share a form with at most one
    character removed, so all pairs are found by grouping these forms.  The close name with
    the most rows is suggested, of equals the first.

    A name has as many forms as characters, so the forms are many times larger than the names.
    They are joined by sorting: the planner knows only the size of the names and would send all forms
    to every executor.
    """
    names = materialise(names, "canonical-names")
    digits = F.regexp_replace("canonical_name", "[^0-9]", "")
    forms = names.withColumn("digits", digits).withColumn("form", F.explode(_without_one("canonical_name")))
    own, other = forms.alias("own"), forms.select(
        "form", "digits", F.col("canonical_name").alias("suggested_name"), F.col("n_rows").alias("rows_of_suggested")).hint("merge").alias("other")
    # A shared form also joins names that lack different characters at different places; these differ in more
    # than one edit unless the lengths are equal and one character is replaced.
    pairs = own.join(other, ["form", "digits"]).where("rows_of_suggested > n_rows").where(
        F.levenshtein("canonical_name", "suggested_name") == 1)
    best = F.min(F.struct(-F.col("rows_of_suggested"), F.col("suggested_name").alias("name")))
    return pairs.groupBy("canonical_name", "n_rows", "total_revenue").agg(best.alias("best")).select(
        "canonical_name", F.col("best.name").alias("suggested_name"), "n_rows", "total_revenue")
