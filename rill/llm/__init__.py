"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and a thin job of
``(spark, folder)`` that applies it to a whole table and returns one row per document or page.
Nothing else in the library imports this package.
"""
