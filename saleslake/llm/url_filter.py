"""URL allow and block lists: a blocked Bloom filter in front of an exact hash join.

A rule lists a host with all its subdomains and the beginning of a path.  Every URL could
be listed under some pairs of host ending and path beginning.  A blocked Bloom filter of
the listed pairs, small enough for every task, lets few others pass; joining those with
the list itself removes the false ones.  Of several rules that fit, the longest decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict) of the default list.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UNLISTED = "allow"

LANES = 8
#: Odd multipliers, one for each 32-bit lane of a block, as in Parquet's split-block filters.
SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D,
                  0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32)


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its bit in every lane of the block."""
    hashes = hashes.view(np.uint64)
    block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return block.astype(np.int64), np.uint32(1) << ((low[:, None] * SALTS) >> np.uint32(27))


def blocked_bloom(hashes: DataFrame, key_bits: int = 16, most_bytes: int = 1 << 24) -> np.ndarray:
    """The filter of a one-column frame of hashes, an array of blocks by lanes.

    It takes ``key_bits`` a key but never more than ``most_bytes``; a fuller filter passes more
    false hits, which the join removes.
    """
    blocks = int(min(most_bytes // (4 * LANES), 1 + hashes.count() * key_bits // (32 * LANES)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes = np.zeros((blocks, LANES), np.uint32)
        for batch in batches:
            np.bitwise_or.at(lanes, *_bits(batch.column(0).to_numpy(), blocks))
        lane = np.flatnonzero(lanes)
        yield pa.RecordBatch.from_arrays([pa.array(lane), pa.array(lanes.ravel()[lane].astype(np.int64))],
                                         ["lane", "bits"])

    filled = hashes.mapInArrow(fill, "lane bigint, bits bigint").groupBy("lane").agg(F.bit_or("bits").alias("bits"))
    lanes, held = np.zeros(blocks * LANES, np.uint32), filled.toArrow()
    lanes[held["lane"].to_numpy()] = held["bits"].to_numpy()
    return lanes.reshape(blocks, LANES)


def possibly_listed(spark: SparkSession, bloom: np.ndarray):
    """A function of an array of hashes: whether each may be in the filter."""
    shared = spark.sparkContext.broadcast(bloom)

    @F.arrow_udf("array<boolean>")
    def test(hashes: pa.Array) -> pa.Array:
        block, bits = _bits(hashes.values.to_numpy(), len(shared.value))
        passed = (shared.value[block] & bits == bits).all(axis=1)
        return pa.ListArray.from_arrays(hashes.offsets, pa.array(passed))
    return test


def url_host(url: str) -> Column:
    """Lower-cased (A-Z) host after the first ``://``; empty without one."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rules_frame(spark: SparkSession, rules=RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, page_id: str = "page_id",
               url: str = "url", unlisted: str = UNLISTED) -> DataFrame:
    """(``page_id``, ``host``, ``path``, ``rule``, ``verdict``) of every row.

    URLs without a rule get a null ``rule`` and the verdict ``unlisted``; null URLs and those
    without ``://`` have an empty host and path.  Each distinct URL is judged once, so repeated
    rows and ids cost nothing more.  A rule listed twice counts once, blocking if either does.
    """
    spark = pages.sparkSession
    rules = (rules_frame(spark) if rules is None else rules)
    listed = (rules.groupBy(F.concat(F.lower("host"), "path").alias("rule"))
              .agg(F.max("verdict").alias("listed_verdict"), F.first(F.length("path")).alias("path_length")))
    lengths = [row.path_length for row in listed.select("path_length").distinct().collect()]
    bloom = blocked_bloom(listed.select(F.xxhash64("rule")))

    parts = pages.select(F.col(url).alias("url")).where(F.col(url).contains("://")).distinct().select(
        "url", F.split(url_host("url"), r"\.").alias("labels"), url_path("url").alias("path"))
    hosts = F.transform(F.sequence(F.lit(1), F.size("labels")),
                        lambda first: F.array_join(F.slice("labels", first, F.size("labels")), "."))
    paths = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                        lambda n: F.substring("path", F.lit(1), n))
    candidates = parts.select("url", hosts.alias("hosts"), paths.alias("paths")).select(
        "url", F.flatten(F.transform("hosts", lambda host: F.transform("paths", lambda path: F.concat(host, path))))
        .alias("rules"))
    tested = candidates.withColumn("listed", possibly_listed(spark, bloom)(F.transform("rules", lambda rule: F.xxhash64(rule))))
    possible = tested.select("url", F.explode(F.filter("rules", lambda _, i: F.get("listed", i))).alias("rule"))
    best = (possible.join(listed, "rule").groupBy("url")
            .agg(F.max(F.struct(F.length("rule"), "rule", "listed_verdict")).alias("best"))
            .select("url", "best.rule", "best.listed_verdict"))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    return rows.join(best, "url", "left").select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path"), "rule",
        F.coalesce("listed_verdict", F.lit(unlisted)).alias("verdict"))
