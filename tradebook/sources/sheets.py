"""Landed spreadsheet export payloads (``{"values": [[cells], ...]}`` JSON files) as sheet rows.

Each payload file holds one export of the sheet, header row first. Files are read in
parallel (a multi-line JSON document is not splittable, so parallelism comes from the number
of files), matched to their ``sheet_exports`` row by file name, and exploded into one row
per sheet row with its position, the same shape as the stored ``journal_rows`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("range", T.StringType(), True),
    T.StructField("majorDimension", T.StringType(), True),
    T.StructField("values", T.ArrayType(T.ArrayType(T.StringType(), True), True), True),
])


def _base_name(path) -> F.Column:
    return F.element_at(F.split(path, "/"), -1)


def read_sheet_payloads(spark: SparkSession, folder: str, file_glob: str = "*.json") -> DataFrame:
    """Payload files under ``folder`` (searched recursively): ``file_name, values``.

    Cells are read as text whatever their JSON type, with no schema inference.
    """
    return (spark.read.schema(PAYLOAD_SCHEMA)
            .option("multiLine", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", file_glob)
            .json(folder)
            .select(_base_name(F.col("_metadata.file_path")).alias("file_name"), "values"))


def payload_rows(payloads: DataFrame, exports: DataFrame) -> DataFrame:
    """Payload rows as ``export_id, row_index, cells``; row 0 is the header.

    Payloads are matched to exports by file name; a payload with no export is dropped.
    """
    listed = exports.select("export_id", _base_name(F.col("file_name")).alias("file_name"))
    return (payloads.join(listed, "file_name")
            .select("export_id", F.posexplode("values").alias("row_index", "cells"))
            .select("export_id", F.col("row_index").cast("int"), "cells"))
