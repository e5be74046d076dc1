"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that can be expressed in SQL have a DuckDB reference query named `<NAME>_SQL`, which the
tests compare them against. The reference SQL favours clarity, using whole-series windows and plain
joins. Queries that persist data write to a new folder in the shared scratch space.
"""
