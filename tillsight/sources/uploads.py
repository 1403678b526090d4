"""Uploaded files: raw bytes of CSV exports sent in for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded files as (upload_id, file_name, uploaded_at, body)."""
    return spark.read.parquet(path).select("upload_id", "file_name", "uploaded_at", "body")
