"""Forecasts daily demand per store and product.

Most store-product pairs sell only a few units a month, which is too sparse for per-pair models. Instead,
one pooled regression learns weights for a pair's recent and long-run sales rates by predicting the last
observed week from the preceding weeks. With less training data, the forecast shrinks towards the
long-run rate. Chain-wide weekday seasonality then distributes the forecast level across the days.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillflow.functions import alias_columns
from tillflow.reports.sales import daily_units
from tillflow.session import materialize

STORE_PRODUCT_KEYS = ("store_id", "product_id")
HORIZON_DAYS = 7
# Lookback window for each rate (mean units per day), capped at the length of the available history.
RATE_WINDOW_DAYS = {"week_rate": 7, "month_rate": 28, "long_rate": 364}

# Prior mean (intercept and rate weights) and prior standard deviation of the regression coefficients.
_PRIOR_BLEND = np.array([0.0, 0.0, 0.0, 1.0])
_PRIOR_SPREAD = 0.25
# Smoothing pseudo-count for each weekday, in days of average sales.
_PRIOR_DAYS = 0.05


@dataclass(frozen=True)
class SalesHistory:
    """Units ``sold`` per store, product and ``day`` (days since the Unix epoch). A missing row means zero sales."""

    daily: DataFrame
    # Chain-wide units sold, keyed by day.
    chain: dict[int, int]

    @classmethod
    def of(cls, sales_silver: DataFrame) -> SalesHistory:
        daily = materialize(daily_units(sales_silver)).withColumn(
            "day", unix_date("transaction_date")
        )
        return cls(daily, dict(daily.groupBy("day").agg(F.sum("sold")).collect()))

    @property
    def end(self) -> int:
        """The day after the last sale."""
        return max(self.chain, default=0) + 1

    def rates(self, origin: int, *extra_aggs: Column) -> DataFrame:
        """Compute sales rates as of ``origin``, plus ``extra_aggs``, for each pair with sales before that day."""
        history_days = max(origin - min(self.chain, default=origin), 1)
        window_days = {
            rate: min(days, history_days) for rate, days in RATE_WINDOW_DAYS.items()
        }
        rates = {
            rate: _sum_units_sold(origin - days, days) / days
            for rate, days in window_days.items()
        }
        store_products = self.daily.groupBy(*STORE_PRODUCT_KEYS).agg(
            F.min("day").alias("first_sale"), *alias_columns(**rates), *extra_aggs
        )
        return store_products.filter(col("first_sale") < origin)

    def weekly_pattern(self, origin: int) -> list[float]:
        """Estimate seasonal factors (mean 1) for the seven days starting at ``origin``, using earlier sales."""
        units_by_offset = {
            day - origin: units for day, units in self.chain.items() if day < origin
        } or {-1: 1}
        # Count every day since the first sale, so a weekday on which the chain is closed gets a factor near 0.
        day_counts = np.bincount(np.arange(min(units_by_offset), 0) % 7, minlength=7)
        units = np.bincount(
            [offset % 7 for offset in units_by_offset],
            list(units_by_offset.values()),
            minlength=7,
        )
        means = (units + _PRIOR_DAYS * units.sum() / day_counts.sum()) / (
            day_counts + _PRIOR_DAYS
        )
        return (means / means.mean()).tolist()


def _sum_units_sold(first_day: int, num_days: int = 1) -> Column:
    return F.sum(
        when(
            col("day").between(first_day, first_day + num_days - 1), col("sold")
        ).otherwise(0)
    )


def forecast_levels(
    history: SalesHistory, origin: int, *extra_aggs: Column
) -> DataFrame:
    """Return :meth:`SalesHistory.rates` plus ``level``, the forecast daily units for the week from ``origin``."""
    intercept, weights = _fit_rate_weights(history, origin)
    prediction = sum(
        (weight * col(rate) for weight, rate in zip(weights, RATE_WINDOW_DAYS)),
        lit(intercept),
    )
    return history.rates(origin, *extra_aggs).withColumn(
        "level", greatest(prediction, lit(0.0))
    )


def _fit_rate_weights(history: SalesHistory, origin: int) -> tuple[float, list[float]]:
    """Fit the intercept and rate weights, using the week before ``origin`` as the target."""
    train_origin = origin - HORIZON_DAYS
    label = (_sum_units_sold(train_origin, HORIZON_DAYS) / HORIZON_DAYS).alias("label")
    terms = [lit(1.0), *map(col, RATE_WINDOW_DAYS), col("label") - col("long_rate")]
    # The variance of counts is proportional to their mean, so downweight high-volume pairs to stop them dominating.
    moments = (
        zeroifnull(F.sum(left * right / (1 + col("long_rate"))))
        for left in terms
        for right in terms
    )
    num_pairs, *moment_sums = (
        history.rates(train_origin, label).agg(count("*"), *moments).first()
    )
    gram_matrix = np.reshape(moment_sums, (len(terms), len(terms)))
    # Bayesian ridge regression: a noisier week (e.g. one with a mistyped quantity) is regularized more strongly.
    noise_variance = (gram_matrix[-1, -1] + 1) / (num_pairs + 1)
    penalty = noise_variance / _PRIOR_SPREAD**2 * np.eye(len(_PRIOR_BLEND))
    intercept, *weights = (
        _PRIOR_BLEND
        + np.linalg.solve(gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1])
    ).tolist()
    return intercept, weights


def backtest(sales_silver: DataFrame) -> DataFrame:
    """Forecast the last week from earlier sales, alongside actuals and a seasonal naive (previous week) baseline."""
    history = SalesHistory.of(sales_silver)
    origin = history.end - HORIZON_DAYS
    day_structs = [
        struct(
            *alias_columns(
                day=lit(day),
                factor=lit(factor),
                actual_units=_sum_units_sold(day),
                naive_units=_sum_units_sold(day - 7),
            )
        )
        for day, factor in enumerate(history.weekly_pattern(origin), origin)
    ]
    daily_forecasts = forecast_levels(
        history, origin, array(*day_structs).alias("week")
    ).select(*STORE_PRODUCT_KEYS, "level", inline("week"))
    return daily_forecasts.select(
        *STORE_PRODUCT_KEYS,
        date_from_unix_date("day").alias("forecast_date"),
        "actual_units",
        "naive_units",
        (col("level") * col("factor")).alias("forecast_units"),
    )
