"""Readers for the raw input tables.

Each table is one Parquet file or folder named ``<name>.parquet`` in an input
folder, or a table ``<database>.<name>`` in the session catalog when the
location given is a catalog database rather than a path.  Columns are selected and cast to the declared schema, so a reader
never depends on what a writer happened to infer, and Catalyst prunes unused
columns right at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_catalog_database(spark: SparkSession, location: str) -> bool:
    """True when ``location`` names a catalog database rather than a path."""
    return "/" not in location and ":" not in location and spark.catalog.databaseExists(location)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table (from a folder or a catalog database) with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    if is_catalog_database(spark, folder):
        raw = spark.table(f"{folder}.{name}")
    else:
        raw = spark.read.parquet(table_path(folder, name))
    missing = [field.name for field in schema.fields if field.name not in raw.columns]
    if missing:
        raise ValueError(f"table {name} in {folder} lacks the columns {missing}")
    return raw.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields])


@dataclass(frozen=True)
class InputTables:
    """The five raw inputs of the warehouse."""

    order_lines: DataFrame
    landing_csv: DataFrame
    returned_orders: DataFrame
    region_managers: DataFrame
    postal_fixes: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> InputTables:
    return InputTables(**{name: read_input(spark, folder, name) for name in InputTables.__dataclass_fields__})
