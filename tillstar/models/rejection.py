"""Payment rejection risk: a probability per payment and a risk score per merchant.

The model is a logistic regression on the amount and on the risk history of the payment's method,
merchant and customer. A risk history compares observed with expected rejections. It is joined from
a table, so the number of customers is not limited by model size.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.graph import propagate_scores
from tillstar.operators.joins import broadcast_if_tiny, join_unique
from tillstar.schema import DERIVED, PAYMENTS, REJECTED, Field, Table
from tillstar.session import run_concurrently
from tillstar.sources.scratch import create_small_df, stage
from tillstar.sources.warehouse import Draft, TableReader

# Smoothing per party: the expected rejections at which its history and the prior have equal weight.
PRIOR_STRENGTH = {"payment_method": 5.0, "merchant_id": 3.0, "customer_id": 1.0}
RISK_HISTORY_TABLES = {
    party: Table(
        f"risk_by_{party}",
        DERIVED,
        (
            Field(party, "string"),
            Field("payments", "bigint"),
            Field("rejections", "bigint"),
            Field("expected", "double"),
            Field("usual_size", "double"),
        ),
    )
    for party in PRIOR_STRENGTH
}
RISK_WEIGHTS = Table(
    "risk_weights", DERIVED, (Field("term", "string"), Field("weight", "double"))
)

FEATURES = (*(f"{party}_effect" for party in PRIOR_STRENGTH), "size", "relative_size")
INTERCEPT = "intercept"
LOG_AMOUNT_EXPR = "ln(1 + abs(payment_amount))"


def label_payments(payments: DataFrame) -> DataFrame:
    """Select the model's input columns from complete payments and add the ``rejected`` label."""
    label = (F.col("status") == REJECTED).alias("rejected")
    return payments.select(
        "payment_id", "payment_date", "payment_amount", *PRIOR_STRENGTH, label
    )


def fit(draft: Draft, labelled_df: DataFrame) -> None:
    """Fit the model on staged, labelled payments and write the risk history and weight tables."""
    examples = labelled_df.withColumn("label", F.col("rejected").cast("int"))
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    _write_risk_history(
        draft, "payment_method", examples.withColumn("expected", F.lit(base_rate))
    )
    # Control for payment method, so that using cash does not make a merchant or customer look safer.
    method_rates = draft.read(RISK_HISTORY_TABLES["payment_method"]).selectExpr(
        "payment_method", "rejections / payments AS expected"
    )
    examples = examples.join(broadcast_if_tiny(method_rates), "payment_method")
    write_tasks = (
        partial(_write_risk_history, draft, p, examples)
        for p in ("merchant_id", "customer_id")
    )
    run_concurrently(draft.spark, *write_tasks)
    features = _with_features(
        examples, draft, own_rejections="label", own_expected="expected"
    )
    draft.replace(
        RISK_WEIGHTS, _fit_weights(stage(features.select("label", *FEATURES)))
    )


def score(tables: TableReader, payments: DataFrame) -> DataFrame:
    """Add the stored model's rejection probability. A party with no history is treated as average."""
    weights = dict(tables.read(RISK_WEIGHTS).collect())
    if not weights:
        raise LookupError("no rejection model has been fitted in this warehouse")
    margin = sum(
        (weights[name] * F.col(name) for name in FEATURES), F.lit(weights[INTERCEPT])
    )
    probability = (1 / (1 + F.exp(-margin))).alias("score")
    return _with_features(payments, tables).select(*payments.columns, probability)


def propagated_risk(
    tables: TableReader, passes: int = 10, kept_share: float = 0.5
) -> DataFrame:
    """Compute each merchant's share of customers with a rejection and propagate it to neighbours.

    A merchant with no rejections still scores high when its customers are rejected elsewhere.
    """
    has_rejection = F.max(F.col("status").eqNullSafe(REJECTED).cast("double"))
    edges = (
        tables.read(PAYMENTS)
        .dropna(subset=["merchant_id", "customer_id"])
        .groupBy(F.col("merchant_id").alias("node"), F.col("customer_id").alias("hub"))
        .agg(has_rejection.alias("value"))
    )
    return propagate_scores(edges, passes, kept_share).selectExpr(
        "node AS merchant_id",
        "links AS customers",
        "base AS base_risk",
        "score AS risk",
    )


def _write_risk_history(draft: Draft, party: str, examples: DataFrame) -> None:
    risk_history = (
        examples.dropna(subset=[party])
        .groupBy(party)
        .agg(
            F.count("*").alias("payments"),
            F.sum("label").alias("rejections"),
            F.sum("expected").alias("expected"),
            F.avg(F.expr(LOG_AMOUNT_EXPR)).alias("usual_size"),
        )
    )
    draft.replace(RISK_HISTORY_TABLES[party], risk_history)


def _with_features(
    payments: DataFrame,
    tables: TableReader,
    own_rejections: str = "0",
    own_expected: str = "0",
) -> DataFrame:
    """Add the feature columns. Training uses leave-one-out risk histories to avoid label leakage."""
    features = {
        "size": LOG_AMOUNT_EXPR,
        "relative_size": f"{LOG_AMOUNT_EXPR} - merchant_id_record.usual_size",
    }
    joined = payments
    for party, prior_strength in PRIOR_STRENGTH.items():
        history_col = f"{party}_record"
        risk_history = tables.read(RISK_HISTORY_TABLES[party]).select(
            party, F.struct("rejections", "expected", "usual_size").alias(history_col)
        )
        joined = join_unique(joined, risk_history, [party], keys_like=payments)
        features[f"{party}_effect"] = (
            f"ln(({history_col}.rejections - {own_rejections} + {prior_strength})"
            f" / ({history_col}.expected - {own_expected} + {prior_strength}))"
        )
    return joined.withColumns(
        {name: F.zeroifnull(F.expr(sql)) for name, sql in features.items()}
    )


def _fit_weights(examples: DataFrame) -> DataFrame:
    spark = examples.sparkSession
    # Add one all-zero example per class so that the fit is defined even if a class is missing.
    neutral_examples = create_small_df(
        spark,
        ([label, *[0.0] * len(FEATURES)] for label in (0, 1)),
        ", ".join(["label int", *(f"{name} double" for name in FEATURES)]),
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(regParam=0.001, tol=1e-5)
    model = regression.fit(assembler.transform(examples.union(neutral_examples)))
    weights = [
        (INTERCEPT, model.intercept),
        *zip(FEATURES, model.coefficients.toArray().tolist()),
    ]
    return create_small_df(spark, weights, RISK_WEIGHTS.ddl)
