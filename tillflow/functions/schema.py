"""Helpers for schemas defined as DDL strings."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType


@cache
def parse_columns(columns: str) -> StructType:
    return StructType.fromDDL(columns)


def column_names(columns: str) -> list[str]:
    return parse_columns(columns).fieldNames()


def prune_schema(columns: str, field_names: Collection[str]) -> str:
    """Prune a DDL schema to ``field_names``. Fields nested in arrays of structs are pruned the same way."""

    def prune_field(field: StructField) -> StructField:
        if not isinstance(field.dataType, ArrayType):
            return field
        element_type = StructType(
            [
                subfield
                for subfield in field.dataType.elementType
                if subfield.name in field_names
            ]
        )
        return StructField(field.name, ArrayType(element_type))

    return StructType(
        [
            prune_field(field)
            for field in parse_columns(columns)
            if field.name in field_names
        ]
    ).toDDL()


def conform_to_schema(df: DataFrame, columns: str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types. Raises if a column is missing."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in parse_columns(columns)
        )
    )
