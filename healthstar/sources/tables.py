"""Readers for the Parquet tables of a tables folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthstar.schema import (
    DIM_LOCATION_SCHEMA,
    DIM_RESTAURANT_SCHEMA,
    FACT_SCHEMA,
    LANDED_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read one table; with ``schema`` the read uses it instead of the file's own."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landing zone as rows: landing_key, line_no, landed_at and ten text columns."""
    return read_table(spark, tables_dir, "landed_rows", LANDED_SCHEMA)


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def dim_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_restaurant", DIM_RESTAURANT_SCHEMA)


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_location", DIM_LOCATION_SCHEMA)


def fact_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_inspection", FACT_SCHEMA)


def removal_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "removal_requests")


def star_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dim_restaurant, dim_location, fact_inspection)."""
    return (
        dim_restaurant(spark, tables_dir),
        dim_location(spark, tables_dir),
        fact_inspection(spark, tables_dir),
    )
