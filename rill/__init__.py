"""rill: machine learning on streams with Spark DataFrames, Spark ML and Structured Streaming.

The package parses labelled text and numeric vectors from Kafka records or text files, trains
and saves text classification pipelines, scores tables and live streams with them, retrains and
swaps models while a stream keeps running, clusters points online with a k-means that forgets
old data, and generates reproducible clustered test data.

Layout:

- ``rill.sources``: Kafka record tables and streams, text line streams, inline tables.
- ``rill.functions``: column expressions (UTF-8 decoding, hashing, record parsers, uniforms).
- ``rill.operators``: DataFrame-to-DataFrame jobs (records, text models, k-means, regression).
- ``rill.streaming``: stream runners and the stateful ``foreachBatch`` jobs.
- ``rill.plans``: named end-to-end jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
