"""Learned summaries of the sales rows: product segments, category prediction and
price anomalies.

All training data is first aggregated to one row per product name (or per
name and label), so model fitting works on the catalogue, not on the sales rows,
and runs on Spark MLlib or grouped DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.text import canonical_label_udf
from saleslake.operators.ordered import is_small, materialise
from saleslake.schema import PRICE_TYPE


def product_features(sales: DataFrame) -> DataFrame:
    """Per product name with a price: ``f_rows = ln(1 + rows)``, ``f_price = ln(1 + mean price)``."""
    return (sales.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("price").cast("double")).alias("mean_price"))
            .where(F.col("mean_price").isNotNull())
            .select("product_name", F.log1p(F.col("rows").cast("double")).alias("f_rows"),
                    F.log1p("mean_price").alias("f_price")))


def _nearest(centers: list[tuple[float, float]]):
    best_dist, best = None, None
    for i, (cx, cy) in enumerate(centers):
        d = (F.col("f_rows") - F.lit(cx)) ** 2 + (F.col("f_price") - F.lit(cy)) ** 2
        if best is None:
            best_dist, best = d, F.lit(i)
        else:
            closer = d < best_dist
            best = F.when(closer, F.lit(i)).otherwise(best)
            best_dist = F.when(closer, d).otherwise(best_dist)
    return best


def product_segments_kmeans(sales: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``k`` product segments by k-means on (f_rows, f_price).

    MLlib's k-means|| seeds and fits the centres; Lloyd rounds then continue on the
    DataFrame until no product changes segment, which must happen, since each change
    lowers the total distance and there are finitely many partitions.  A segment that
    runs empty restarts at the product farthest from its centre.  Each round moves only
    ``k`` centre rows to the driver.
    """
    feats = materialise(product_features(sales), "product-features")
    if feats.select("f_rows", "f_price").distinct().limit(k).count() < k:
        raise ValueError(f"fewer than {k} distinct products: no {k} segments exist")
    vectors = VectorAssembler(inputCols=["f_rows", "f_price"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(vectors)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    assigned = feats.withColumn("segment", _nearest(centers).cast("int"))
    while True:
        means = {r["segment"]: (r["x"], r["y"]) for r in assigned.groupBy("segment").agg(
            F.avg("f_rows").alias("x"), F.avg("f_price").alias("y")).collect()}
        for empty in set(range(k)) - set(means):
            far = assigned.orderBy(_distance(means, F.col("segment")).desc(), "product_name").first()
            means[empty] = (far.f_rows, far.f_price)
        moved = feats.withColumn("segment", _nearest([means[i] for i in range(k)]).cast("int"))
        changed = assigned.withColumn("next", _nearest([means[i] for i in range(k)])).where("segment != next")
        if changed.isEmpty():
            return assigned.select("product_name", "f_rows", "f_price", "segment")
        assigned = moved


def _distance(centers: dict[int, tuple[float, float]], segment):
    """Squared distance of a product from the centre of its segment."""
    return F.coalesce(*[F.when(segment == i, (F.col("f_rows") - x) ** 2 + (F.col("f_price") - y) ** 2)
                        for i, (x, y) in centers.items()])


def category_from_name(sales: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Predicts a canonical category for product names sold without one.

    A name already seen with a category gets its most frequent canonical label.
    Other names are classified by a multinomial naive Bayes model over the words
    of the name, trained on (name, label) pairs weighted by their row counts.  Names
    can't be classified if no row at all has a category.
    """
    named = sales.where(F.col("product_name").isNotNull())
    pairs = (named.where(F.col("category").isNotNull())
             .groupBy("product_name", "category").agg(F.count(F.lit(1)).alias("n")))
    labels = (pairs.select("category").distinct()
              .withColumn("label", canonical_label_udf("category")))
    votes = materialise(pairs.join(labels, "category").groupBy("product_name", "label").agg(F.sum("n").alias("n")),
                        "category-votes")
    majority = (votes.groupBy("product_name")
                .agg(F.max(F.struct("n", F.col("label"))).alias("best"))
                .select("product_name", F.col("best.label").alias("predicted_category")))
    targets = materialise(named.where(F.col("category").isNull()).select("product_name").distinct(),
                          "uncategorised-names")
    known = targets.join(majority, "product_name")
    unknown = targets.join(majority, "product_name", "left_anti")
    if votes.isEmpty():
        if not targets.isEmpty():
            raise ValueError("no sales row has a category to learn from")
        return known

    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="product_name", outputCol="words", pattern=r"[\s\p{Punct}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep"),
        NaiveBayes(featuresCol="features", labelCol="label_idx", weightCol="w",
                   modelType="multinomial", smoothing=1.0),
    ])
    model = pipeline.fit(votes.withColumn("w", F.col("n").cast("double")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category",
                             labels=model.stages[2].labels)
    guessed = to_label.transform(model.transform(unknown)).select("product_name", "predicted_category")
    return known.unionByName(guessed)


def price_anomaly_rows(sales: DataFrame, ratio: float = 10.0, min_rows: int = 3) -> DataFrame:
    """Sales rows whose unit price is implausible for their product.

    Reasons: ``zero_price``; ``placeholder_price`` (the largest DECIMAL(10,2),
    99999999.99); ``off_scale`` (at least ``ratio`` times above or below the
    product's median price, typical of a misplaced decimal point or extra
    digits).  Rows of products with fewer than ``min_rows`` priced rows, or without a name, are
    judged against the median of their category.
    Medians come from mergeable quantile sketches, one per product.  They are stored, and sent
    to the sales rows unless there are too many, so that a product with most of the rows stays spread.
    """
    priced = sales.where(F.col("price").isNotNull())
    median = F.percentile_approx("price", 0.5, 10_000).cast(PRICE_TYPE)
    products = priced.groupBy("product_name").agg(median.alias("product_median"), F.count(F.lit(1)).alias("priced_rows"))
    categories = priced.groupBy("category").agg(median.alias("category_median"))
    own = F.when(F.col("priced_rows") >= min_rows, F.col("product_median")).otherwise(F.col("category_median"))
    medians = [materialise(products, "product-medians"), materialise(categories, "category-medians")]
    products, categories = [F.broadcast(stored) if is_small(stored) else stored for stored in medians]
    joined = (priced.join(products, "product_name", "left").join(categories, "category", "left")
              .withColumn("median_price", own))
    rel = F.when(F.col("median_price") > 0, F.col("price").cast("double") / F.col("median_price").cast("double"))
    reasons = F.filter(F.array(
        F.when(F.col("price") == 0, F.lit("zero_price")),
        F.when(F.col("price") == F.lit(99999999.99).cast(PRICE_TYPE), F.lit("placeholder_price")),
        F.when((F.col("price") > 0) & ((rel >= ratio) | (rel <= 1.0 / ratio)), F.lit("off_scale"))),
        lambda x: x.isNotNull())
    return (joined.select("id", "product_name", "category", "quantity", "price", "sale_date", "region",
                          "median_price", F.round(rel, 4).alias("price_ratio"), reasons.alias("reasons"))
            .where(F.size("reasons") > 0))
