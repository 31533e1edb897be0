"""Small tables that every micro-batch brings up to date.

The table after micro-batch n is computed from the one after n - 1 and replaces the one after n - 2. A batch that
is replayed after a restart therefore starts from the same table as before and counts nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StateTable:
    """The newest two versions of a table under ``root``, by micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, as_of bigint").parquet(path)

    def before(self, batch_id: int) -> DataFrame:
        """What the micro-batch before ``batch_id`` left; no rows for the first one."""
        if batch_id == 0:
            # The filter lets Spark see that there are no rows, and leave out what depends on them.
            return self.spark.createDataFrame([], self.schema).filter(F.lit(False))
        return self._read(f"{self.root}/{(batch_id - 1) % 2}").filter(F.col("as_of") == batch_id - 1).drop("as_of")

    def write(self, table: DataFrame, batch_id: int) -> None:
        table.withColumn("as_of", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.root}/{batch_id % 2}")

    def newest(self) -> DataFrame:
        """What the last micro-batch left; no rows if none ran. Read it before two more batches have run."""
        versions = []
        for slot in (0, 1):
            try:
                version = self._read(f"{self.root}/{slot}")
            except AnalysisException:
                continue
            as_of = version.agg(F.max("as_of")).first()[0]
            if as_of is not None:
                versions.append((as_of, version))
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return max(versions, key=lambda v: v[0])[1].drop("as_of")
