"""Cluster merchants by their payment behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.keys import get_merchant_id_mapping
from tillstar.reports.star import with_lookup_flag, read_flagged_facts
from tillstar.schema import METHOD_LOOKUP
from tillstar.session import run_concurrently
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import TableReader

CARD_METHOD = "Card"

# Features averaged over a merchant's fact rows, mapped to their per-row SQL expressions.
MEAN_FEATURES = {
    "log_amount": "ln(1 + abs(payment_amount))",
    "rejected_share": "int(rejected)",
    "card_share": "int(by_card)",
    "weekend_share": "int(weekday(payment_date) >= 5)",
}
FEATURES = ("log_count", *MEAN_FEATURES)

# A standard deviation below this is floating-point noise in a constant feature.
MIN_STDDEV = 1e-12


def build_merchant_features(tables: TableReader, min_facts: int = 10) -> DataFrame:
    """Compute features for the merchants that have enough fact rows for meaningful ratios."""
    feature_sums = (
        F.expr(f"sum({sql}) AS {name}") for name, sql in MEAN_FEATURES.items()
    )
    return (
        with_lookup_flag(
            read_flagged_facts(tables), tables, METHOD_LOOKUP, CARD_METHOD, "by_card"
        )
        .groupBy("merchant_fk")
        .agg(F.count("*").alias("facts"), *feature_sums)
        .join(get_merchant_id_mapping(tables), "merchant_fk")
        .groupBy("merchant_id")
        .agg(*(F.sum(name).alias(name) for name in ("facts", *MEAN_FEATURES)))
        .filter(F.col("facts") >= min_facts)
        .selectExpr(
            "merchant_id",
            "ln(facts) AS log_count",
            *(f"{name} / facts AS {name}" for name in MEAN_FEATURES),
        )
    )


def segment_merchants(
    tables: TableReader, segments: int = 5, starts: int = 4
) -> DataFrame:
    """Assign each merchant a ``segment`` using k-means on the standardised features.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeds is used.
    """
    features_df = stage(build_merchant_features(tables))
    stat_exprs = (F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    count, *feature_stats = features_df.agg(F.count("*"), *stat_exprs).first()
    if not count:
        return features_df.withColumn("segment", F.lit(0))
    standardised = (
        (F.col(name) - mean) / stddev if stddev > MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    points = features_df.withColumn("features", array_to_vector(F.array(*standardised)))
    # The block solver fails when there are fewer distinct points than segments.
    estimators = (
        KMeans(
            k=segments,
            seed=seed,
            maxIter=30,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        )
        for seed in range(starts)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
