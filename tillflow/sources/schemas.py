"""DDL schemas for all inputs. Every field is nullable except the lineage columns."""

# Lineage columns for feed rows: source file and arrival time (UTC).
ARRIVAL = "source_file string, arrived_at timestamp_ntz"
ARRIVAL_NAMES = ("source_file", "arrived_at")
# Lineage columns from the bronze layer onwards, in London local time.
LOAD = "source_file string, load_timestamp timestamp_ntz, processing_date date"
# Bronze also keeps the UTC timestamp, because London local time is ambiguous when DST ends in October.
BRONZE_LOAD = f"{LOAD}, arrived_at timestamp_ntz"
# Lineage columns for staged master data changes: source and ingestion time (London local time).
STAGING = (
    "source_file string, sheet_name string, ingested_at timestamp_ntz, load_date date"
)

SALE = """
    transaction_id string, transaction_date_time string, store_id string, product_details_json string,
    payment_method string"""

# Schema of the JSON in product_details_json. Prices are in whole currency units.
BASKET = "array<struct<ProductID: string, Quantity: int, UnitPrice: int>>"

DELIVERY = """
    receipt_id string, shipment_date string, store_id string, supplier_id string, product_id string,
    product_name string, quantity_shipped double, unit_of_measure string, unit_cost double, total_cost double,
    expiry_date string, remarks string"""

STORE_INVENTORY = "struct<current_stock: int, safety_stock: int, reorder_point: int>"
HISTORICAL_METRICS = (
    "struct<avg_daily_sales: double, stockout_risk: double, seasonality_factor: double>"
)

ORDER = f"""
    order_id string, generated_date_time timestamp_ntz, order_date date,
    model_metadata struct<model_version: string, model_type: string, training_date: date, overall_confidence: double>,
    line_items array<struct<
        line_number: int, product_id: string, product_name: string, category_id: string, supplier_id: string,
        store_id: string, unit_of_measure: string, store_inventory: {STORE_INVENTORY},
        forecasted_demand: int, forecast_confidence: double, recommended_quantity: int, unit_cost: double,
        total_cost: double, expected_delivery_date: date, priority: string, historical_metrics: {HISTORICAL_METRICS}>>,
    order_summary struct<
        total_line_items: int, total_order_value: double, high_priority_items: int,
        items_needing_stockout_prevention: int>"""

PRODUCT_DETAILS = """
    product_name string, category_id string, department_id string, description string, unit_of_measure string"""

PRODUCT_UPDATE = (
    f"product_id string, {PRODUCT_DETAILS}, start_date date, delete_flag string"
)
PRICE_UPDATE = "product_id string, store_id string, selling_price double, is_active string, updated_on timestamp_ntz"
COST_UPDATE = "product_id string, supplier_id string, supplier_price double, is_active string, updated_on timestamp_ntz"

SAFETY_THRESHOLD = "product_id string, store_id string, threshold_quantity int"
PROCESS_WATERMARK = "process_type string, last_updated_on timestamp_ntz"

TEXT_FILE = "path string, arrived_at timestamp_ntz, content string"
BINARY_FILE = "path string, arrived_at timestamp_ntz, content binary"

# Schemas of the input tables in a data directory, keyed by table name.
TABLES = {
    "daily_sales": f"{SALE}, {ARRIVAL}",
    "inbound_deliveries": f"{DELIVERY}, {ARRIVAL}",
    "supplier_orders": f"{ORDER}, {ARRIVAL}",
    "product_updates": f"{PRODUCT_UPDATE}, {STAGING}",
    "product_price_updates": f"{PRICE_UPDATE}, {STAGING}",
    "supplier_cost_updates": f"{COST_UPDATE}, {STAGING}",
    "safety_thresholds": SAFETY_THRESHOLD,
    "process_watermarks": PROCESS_WATERMARK,
    "feed_files": TEXT_FILE,
    "master_workbooks": BINARY_FILE,
}


def sender_name(column: str) -> str:
    """Convert a column name to the source systems' naming convention, e.g. ``product_id`` to ``ProductID``."""
    return "".join(
        "ID" if word == "id" else word.capitalize() for word in column.split("_")
    )
