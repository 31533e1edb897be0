"""Small inline tables with named, typed columns (hand-written training sets, fixtures)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with a DDL ``schema`` such as ``"id long, label int, words string"``.

    Meant for small, hand-written tables; large inputs belong in files.
    """
    return spark.createDataFrame(list(rows), schema)
