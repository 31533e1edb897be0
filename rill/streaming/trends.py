"""Tables about served predictions that every micro-batch brings up to date.

Both take micro-batches from ``rill.streaming.ledger.write_each_once``, so copies of a record count once, and
both are computed from what the micro-batch before left, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.streaming.serving import score_records
from rill.streaming.state import StateTable


class PredictionTrend:
    """Scored records, positive ones and the sum of their probabilities per UTC hour of record time.

    A record counts in its own hour however late it comes, so no hour is ever closed; the table has one
    row per hour.
    """

    def __init__(self, spark: SparkSession, root: str, model: PipelineModel):
        self.model = model
        self.state = StateTable(spark, root, "hour timestamp, n bigint, n_positive bigint, total double")

    def add(self, records: DataFrame, batch_id: int) -> None:
        # Whole hours since 1970 don't depend on the session's time zone.
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
        scored = score_records(self.model, records, keep=("timestamp",)).select(
            hour.alias("hour"), F.lit(1).alias("n"), (F.col("prediction") == 1.0).cast("int").alias("n_positive"),
            F.col("probability").alias("total"))
        sums = [F.sum(c).alias(c) for c in ("n", "n_positive", "total")]
        self.state.write(self.state.before(batch_id).unionByName(scored).groupBy("hour").agg(*sums), batch_id)

    def hours(self) -> DataFrame:
        return self.state.newest().select("hour", "n", "n_positive", (F.col("total") / F.col("n")).alias("mean_probability"))


class AccountTable:
    """The newest record of every account, a non-null key, with its text and predicted class.

    The latest timestamp decides, then the higher partition, then the higher offset, so a late record never
    replaces a newer one.
    """

    COLUMNS = "key binary, partition int, offset bigint, timestamp timestamp, words string, probability double, prediction double"

    def __init__(self, spark: SparkSession, root: str, model: PipelineModel):
        self.model = model
        self.state = StateTable(spark, root, self.COLUMNS)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != "key"]
        newest = F.max_by(F.struct(*others), F.struct("timestamp", "partition", "offset"))
        return rows.groupBy("key").agg(newest.alias("_newest")).select("key", "_newest.*")

    def update(self, records: DataFrame, batch_id: int) -> None:
        keyed = records.filter("key is not null and value is not null").select("key", "partition", "offset", "timestamp", "value")
        scored = score_records(self.model, self._newest(keyed), keep=("key", "partition", "offset", "timestamp"))
        self.state.write(self._newest(self.state.before(batch_id).unionByName(scored)), batch_id)

    def newest(self) -> DataFrame:
        return self.state.newest()
