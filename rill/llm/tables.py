"""Helpers shared by the corpus jobs: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.session import checkpoint_root

#: One character that is neither a blank nor a control blank (tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, where any executor can
    read it again after another one is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))
