"""Operators that prepare text for training language models.

Each module holds one operator as a DataFrame function with its own parameters,
and a thin job ``job(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
