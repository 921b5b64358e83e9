"""Named queries over a directory of input tables.

Each is a function of `(spark, data_dir)` that returns a DataFrame. Those that write tables or
reports also take an `output_dir`, which defaults to scratch space. Each module's `_sql` counterpart
holds equivalent DuckDB reference queries, not designed to scale, and the tests compare the two.
"""
