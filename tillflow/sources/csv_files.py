"""CSV layouts, header validation and parsing for the sales and deliveries feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    regexp_extract,
    size,
    split,
    when,
)
from pyspark.sql.types import DoubleType

from tillflow.functions.schema import column_names, parse_columns
from tillflow.functions.text import decimal_number
from tillflow.sources import schemas

LANDING_ROOT = "/landing"
LINE_END = r"\r?\n"


@dataclass(frozen=True)
class CsvLayout:
    """A feed's CSV format: its directory name, field separator and columns in file order."""

    feed: str
    separator: str
    columns: str

    @property
    def header(self) -> str:
        return self.separator.join(map(schemas.sender_name, column_names(self.columns)))

    @property
    def text_columns(self) -> str:
        """The raw DDL schema, with columns named as in the header and all typed as strings."""
        return ", ".join(f"{name} string" for name in self.header.split(self.separator))

    @property
    def options(self) -> dict[str, str]:
        return {"sep": self.separator, "quote": '"', "escape": '"'}

    def holds(self, path_col: str) -> Column:
        """Check whether a path is under this feed's landing directory."""
        return col(path_col).startswith(f"{LANDING_ROOT}/{self.feed}/")

    def field_count(self, line: Column) -> Column:
        """Return the number of fields in a header line, or null if the line is empty."""
        return when(line != "", size(split(line, self.separator)))

    def status(self, field_count: Column, header_matches: Column) -> Column:
        """Return a file's validation status based on its first line."""
        return (
            when(field_count.isNull(), "EMPTY")
            .when(field_count != len(column_names(self.columns)), "WRONG_COUNT")
            .when(~header_matches, "WRONG_NAMES")
            .otherwise("OK")
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``line, source_file, arrived_at`` rows into typed records.

        Fields are read by position and are not trimmed. Empty and missing fields become null, extra
        fields are dropped, and an invalid number nulls only that field. Quotes are recognized only
        at the start of a field, which allows unquoted JSON in the sales feed.
        """
        record = from_csv("line", self.text_columns, self.options)
        return self.typed(
            lines.filter("line != ''").select(
                inline(array(record)), "source_file", "arrived_at"
            )
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Rename and cast :attr:`text_columns` to the declared schema."""
        schema = parse_columns(self.columns)
        casts = {
            field.name: decimal_number(field.name)
            for field in schema
            if field.dataType == DoubleType()
        }
        return raw_df.withColumnsRenamed(
            {schemas.sender_name(name): name for name in schema.names}
        ).withColumns(casts)


SALES_CSV = CsvLayout("daily_sales", ";", schemas.SALE)
DELIVERIES_CSV = CsvLayout("inbound_deliveries", ",", schemas.DELIVERY)


def first_line(content_col: str) -> Column:
    """Extract the first line of a string column, excluding the byte order mark and line terminator."""
    return regexp_extract(content_col, r"\A\x{FEFF}?([^\n]*?)(?:\r?\n|\z)", 1)


def check_headers(files: DataFrame) -> DataFrame:
    """Validate the headers of whole files (``path, content``), adding ``feed``, ``status`` and ``column_count``."""
    header = col("_header")
    layouts = (SALES_CSV, DELIVERIES_CSV)

    def select_by_feed(build_expr) -> Column:
        return coalesce(
            *(when(layout.holds("path"), build_expr(layout)) for layout in layouts)
        )

    status = select_by_feed(
        lambda layout: layout.status(col("column_count"), header == layout.header)
    )
    return (
        files.withColumn("_header", first_line("content"))
        .withColumn("feed", select_by_feed(lambda layout: lit(layout.feed)))
        .withColumn(
            "column_count", select_by_feed(lambda layout: layout.field_count(header))
        )
        .withColumn("status", coalesce(status, lit("UNKNOWN_FEED")))
        .drop("_header")
    )
