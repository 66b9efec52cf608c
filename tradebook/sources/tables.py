"""Readers of the landed tables with fixed schemas (no inference, no header reading)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.schema import JOURNAL_ROWS_SCHEMA, PAYLOAD_PAGES_SCHEMA, SECTOR_LISTINGS_SCHEMA, SHEET_EXPORTS_SCHEMA


def read_sheet_exports(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed export payload: id, spreadsheet, export and landing times."""
    return spark.read.schema(SHEET_EXPORTS_SCHEMA).parquet(path)


def read_journal_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored row of an export payload: ``export_id, row_index, cells``."""
    return spark.read.schema(JOURNAL_ROWS_SCHEMA).parquet(path)


def read_sector_listings(spark: SparkSession, path: str) -> DataFrame:
    """Vendor feed of ticker classifications."""
    return spark.read.schema(SECTOR_LISTINGS_SCHEMA).parquet(path)


def read_payload_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per kept page of a payload file: ``file_name, first_row, body``."""
    return spark.read.schema(PAYLOAD_PAGES_SCHEMA).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(sheet_exports, journal_rows)`` stored under ``root``."""
    return (read_sheet_exports(spark, table_path(root, "sheet_exports")),
            read_journal_rows(spark, table_path(root, "journal_rows")))
