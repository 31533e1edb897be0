"""A live topic scored from servers and topic to sink; a file stream of records takes the broker's place."""

from __future__ import annotations

from pyspark.sql import functions as F

from rill.plans.text import fit_app_model
from rill.sources.kafka import KAFKA_COLUMNS, stream_record_dump
from rill.streaming import serving


def test_topic_to_sink_resumes(spark, data_dir, scratch, monkeypatch):
    folder, asked = f"{data_dir}/sf0.001", []
    records = spark.read.parquet(f"{folder}/messages.parquet").filter("topic = 'hello'").select(*KAFKA_COLUMNS)
    records = records.dropDuplicates(["topic", "partition", "offset"]).cache()

    def topic_of_files(spark, servers, topic, starting):
        asked.append((servers, topic, starting))
        return stream_record_dump(spark, f"{scratch}/in", topic)
    monkeypatch.setattr(serving, "stream_topic", topic_of_files)
    model = fit_app_model(spark, folder)
    for half in (0, 1):
        records.filter(F.col("offset") % 2 == half).write.mode("append").parquet(f"{scratch}/in")
        query = serving.serve_topic(spark, model, "broker:9092", "hello", "parquet", f"{scratch}/out",
                                    f"{scratch}/checkpoint", starting="earliest", every="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    assert asked == [("broker:9092", "hello", "earliest")] * 2
    place = lambda df: sorted((r.partition, r.offset) for r in df.select("partition", "offset").collect())
    got = spark.read.parquet(f"{scratch}/out")
    assert place(got) == place(records.filter("value is not null"))
    assert got.filter("probability between 0 and 1").count() == got.count() > 0
