from __future__ import annotations

import pytest

from tests.builders import product, make_sale, write_tables
from tillflow.feeds import SALES
from tillflow.jobs.feed import feed_job
from tillflow.plans.dataset import Dataset
from tillflow.session import overridden


@pytest.mark.parametrize(
    "broadcast_limit, is_dealt_again", [("10m", False), ("-1", True)]
)
def test_silver_is_repartitioned_by_date_only_after_shuffle_join(
    spark, tmp_path, write_plans, broadcast_limit, is_dealt_again
):
    dataset = Dataset(
        spark,
        write_tables(tmp_path, product_updates=[product()], daily_sales=[make_sale()]),
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        store = feed_job(dataset.stream(SALES), f"{tmp_path}/out").run()
    assert store.read(SALES.silver_table).count() == 1
    (plan,) = write_plans["silver"]
    assert ("Exchange hashpartitioning(transaction_date" in plan) == is_dealt_again
