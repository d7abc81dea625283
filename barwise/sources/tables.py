"""Read input tables with their explicit schemas; never infer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, ``{base_dir}/{name}.parquet``, read with its fixed schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticks")


def daily_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_quotes")


def instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "instruments")


def holidays(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "holidays")


def settlement_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "settlement_notices")


def order_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_ledger")


def notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "notifications")


def receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "receipts")


def param_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "param_sets")
