"""Readers for the workload's raw tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "price_bars",
    "extract_runs",
    "symbols",
    "weather_responses",
    "weather_history",
    "leaderboard_rows",
    "model_registry",
    "exchange_holidays",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def price_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def extract_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extract_runs")


def symbols(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbols")


def weather_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")


def weather_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_history")


def leaderboard_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "leaderboard_rows")


def exchange_holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exchange_holidays")


def model_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")
