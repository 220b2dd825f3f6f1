"""Estimates price elasticity of demand from weekly units sold and the price charged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, ln, regr_sxx, regr_sxy, regr_syy, when

from tillflow.functions.dates import week_start

# A variable is treated as constant if its sum of squares is below this value.
VARIANCE_EPSILON = 1e-12


def price_elasticity(sales_silver: DataFrame) -> DataFrame:
    """Estimate each department's OLS slope of weekly log units on log price, with product fixed effects.

    With fixed effects, the fit depends only on each product's centred sums of squares.
    These are additive, so all departments are solved exactly in a single pass.
    """
    product_keys = ("department_id", "product_id")
    weekly_sales = sales_silver.groupBy(
        *product_keys, week_start("transaction_date")
    ).agg(
        ln(F.sum("quantity")).alias("y"),
        ln(F.sum("total_amount") / F.sum("quantity")).alias("x"),
    )
    product_stats = weekly_sales.groupBy(*product_keys).agg(
        count("*").alias("weeks"),
        regr_sxx("y", "x").alias("xx"),
        regr_sxy("y", "x").alias("xy"),
        regr_syy("y", "x").alias("yy"),
    )
    xx, xy, yy = (F.sum(name) for name in ("xx", "xy", "yy"))
    return product_stats.groupBy("department_id").agg(
        count("*").alias("products"),
        F.sum("weeks").alias("observations"),
        when(xx >= VARIANCE_EPSILON, xy / xx).alias("elasticity"),
        when(
            (xx >= VARIANCE_EPSILON) & (yy >= VARIANCE_EPSILON), xy * xy / (xx * yy)
        ).alias("r_squared"),
    )
