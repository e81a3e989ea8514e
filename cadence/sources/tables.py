"""Reading the catalog's Parquet tables from a folder holding ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the catalog tables under its declared schema.

    Declaring the schema keeps column types stable across deliveries and lets
    the scan prune columns and push filters into the Parquet reader.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def raw_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_tracks")


def raw_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_artists")


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_lines")


def track_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "track_pairs")


def roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "roles")


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")
