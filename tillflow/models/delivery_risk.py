"""Predicts the probability that a newly ordered item misses its expected delivery date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_sub,
    datediff,
    lit,
    weekday,
    zeroifnull,
)

from tillflow.jobs.order_matching import ITEM
from tillflow.session import materialize

# Start and end of the backtest window, in days before the latest order. Orders this old have a known outcome.
BACKTEST_DAYS_BACK = (27, 14)

_FEATURES = ("supplier_id", "lead_days", "supplier_lead", "weekday")
_NUM_HASHED_FEATURES = 2**16
# Prior strength per coefficient, in training examples. Shrinks suppliers with little history towards the average.
_PRIOR_EXAMPLES = 3.0


def _with_features(items: DataFrame) -> DataFrame:
    """Add features available at order time: lead time, its interaction with supplier, and delivery weekday."""
    lead_days = datediff("expected_delivery_date", "order_date").cast("string")
    return items.withColumns(
        {
            "lead_days": lead_days,
            "supplier_lead": concat_ws("/", "supplier_id", lead_days),
            "weekday": weekday("expected_delivery_date").cast("string"),
        }
    )


def fit(examples: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on items labelled by ``missed`` and return a function that adds ``risk``."""
    labelled = _with_features(examples).withColumn(
        "label", col("missed").cast("double")
    )
    # Aggregate identical examples into weighted rows so the cost per iteration does not grow with the order history.
    weighted_examples = materialize(labelled.groupBy(*_FEATURES, "label").count())
    weight = col("count")
    total_count, missed_count = weighted_examples.agg(
        zeroifnull(F.sum(weight)), zeroifnull(F.sum(weight * col("label")))
    ).first()
    if missed_count in (0, total_count):
        return lambda items: items.withColumn(
            "risk", lit((missed_count + 1) / (total_count + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_EXAMPLES / total_count,
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(weighted_examples))

    def add_risk(items: DataFrame) -> DataFrame:
        scored = model.transform(hasher.transform(_with_features(items)))
        return scored.select(
            *items.columns, vector_to_array("probability")[1].alias("risk")
        )

    return add_risk


def backtest(statuses: DataFrame) -> DataFrame:
    """Score a two-week window of matched order items, training only on items due before the window starts."""
    examples = materialize(
        statuses.select(*ITEM, (col("status") != "ON_TIME").alias("missed"))
    )
    last_order_date = examples.agg(F.max("order_date")).scalar()
    test_start, test_end = (
        date_sub(last_order_date, days) for days in BACKTEST_DAYS_BACK
    )
    add_risk = fit(examples.filter(col("expected_delivery_date") < test_start))
    return add_risk(examples.filter(col("order_date").between(test_start, test_end)))
