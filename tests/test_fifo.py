from __future__ import annotations

from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import day
from tillflow.reports.stock import fifo_cost_of_sales
from tillflow.session import ROWS_PER_TASK_SETTING, overridden


def test_fifo_partition_size_stays_bounded_as_input_grows(spark):
    today = lit(day("2024-10-01"))
    for num_pairs in (1000, 4000):
        pairs_df = spark.range(num_pairs).selectExpr(
            "'S1' AS store_id", "string(id) AS product_id"
        )
        sales_df = pairs_df.withColumns({"transaction_date": today, "quantity": lit(3)})
        lots_df = pairs_df.withColumns(
            {
                "processing_date": today,
                "quantity_shipped": lit(2.0),
                "unit_cost": lit(5.0),
            }
        )
        with overridden(spark, {ROWS_PER_TASK_SETTING: "1000"}):
            costs_pdf = (
                fifo_cost_of_sales(sales_df, lots_df)
                .withColumn("task", spark_partition_id())
                .toPandas()
            )
        assert list(costs_pdf.cost_of_sales) == [10.0] * num_pairs
        assert costs_pdf.task.value_counts().max() < 350
