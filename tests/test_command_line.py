"""End-to-end CLI tests, from landing files and workbooks to the inventory database."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    parse_timestamp,
    make_basket_json,
    day,
    make_order,
    make_order_line,
    product,
    make_sale,
    make_workbook,
    write_tables,
)
from tests.compare import assert_same_rows
from tillflow.cli import main
from tillflow.config import ConfigError, EnvironmentConfig
from tillflow.feeds import SALES
from tillflow.master.dimensions import PRODUCTS

# Spark's bundled Derby runs inside the test process, in memory and without a port.
JDBC_URL = "jdbc:derby:memory:inventory;create=true"

CONFIG_TEMPLATE = """
warehouse = "{root}/warehouse"
landing = "{root}/landing"
uploads = "{root}/uploads"

[database]
url = "{database}"
thresholds = "thresholds"
marks = "marks"
staging = "staging"
sender_names = true

[spark]
"spark.sql.session.timeZone" = "{zone}"
"""


def put(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def make_product_workbook(product_id: str) -> bytes:
    return make_workbook(
        {"Sheet1": [["ProductID", "StartDate"], [product_id, day("2024-01-01")]]}
    )


def test_failed_job_blocks_downstream_jobs(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        daily_sales=[make_sale()],
        product_price_updates=[],
        supplier_cost_updates=[],
    )
    put(tmp_path / "product_updates.parquet/0.parquet", "corrupted on purpose")
    with pytest.raises(StreamingQueryException):
        EnvironmentConfig(f"{tmp_path}/warehouse", tables_dir).open(spark).refresh()
    assert not (tmp_path / "warehouse/sales").exists()


@pytest.fixture
def only_a_sale(spark, tmp_path) -> str:
    """Create an environment whose only input is one sale, and return its config file path."""
    tables_dir = write_tables(tmp_path, daily_sales=[make_sale()])
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    config_text = f'warehouse = "{tmp_path}/warehouse"\ntables = "{tables_dir}"\nspark."spark.sql.session.timeZone" = "{time_zone}"'
    put(tmp_path / "settings.toml", config_text)
    return str(tmp_path / "settings.toml")


def test_feed_command_fails_without_master_data(only_a_sale, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["--config", only_a_sale, "feed", "sales"])
    assert "product_master/history has not been written yet" in capsys.readouterr().err


def test_query_command_does_not_overwrite_existing_output(
    spark, only_a_sale, tmp_path, capsys
):
    main(["queries"])
    assert "sales_line_items: One row per" in capsys.readouterr().out
    command = [
        "--config",
        only_a_sale,
        "query",
        "sales_line_items",
        "--output",
        f"{tmp_path}/lines",
    ]
    main(command)
    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "already exists" in capsys.readouterr().err
    assert spark.read.parquet(f"{tmp_path}/lines").first().total_amount == 10


def test_running_feed_picks_up_new_files_and_products(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, daily_sales=[make_sale()], product_updates=[product()]
    )
    warehouse = EnvironmentConfig(f"{tmp_path}/warehouse", tables_dir).open(spark)
    warehouse.update_master(PRODUCTS)
    (query,) = warehouse.feed_job(SALES).start(every="1 second")
    try:
        query.processAllAvailable()
        write_tables(tmp_path, product_updates=[product(product_id="P2")])
        warehouse.update_master(PRODUCTS)
        write_tables(
            tmp_path,
            daily_sales=[
                make_sale(product_details_json=make_basket_json(("P2", 1, 7)))
            ],
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.gold(SALES).select("product_id", "total_amount"),
        [("P1", 10), ("P2", 7)],
    )


def test_example_config_reads_secrets_from_environment_variables(monkeypatch):
    config_path = Path(__file__).parents[1] / "config/example.toml"
    monkeypatch.delenv("INVENTORY_JDBC_URL", raising=False)
    with pytest.raises(ConfigError, match="INVENTORY_JDBC_URL is not set"):
        EnvironmentConfig.load(config_path)
    # Dummy connection settings for the test.
    for name in ("INVENTORY_JDBC_URL", "INVENTORY_USER", "INVENTORY_PASSWORD"):
        monkeypatch.setenv(name, "not-a-secret")
    config = EnvironmentConfig.load(config_path)
    assert config.database.options[
        "password"
    ] == "not-a-secret" and "not-a-secret" not in repr(config)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('tables = "t"', "warehouse"),
        ('warehouse = "w"\nlanding = "l"', "uploads and database"),
        ("typo = 1", "typo"),
    ],
)
def test_invalid_config_is_rejected(tmp_path, text, complaint):
    put(tmp_path / "settings.toml", text)
    with pytest.raises(ConfigError, match=complaint):
        EnvironmentConfig.load(tmp_path / "settings.toml")
