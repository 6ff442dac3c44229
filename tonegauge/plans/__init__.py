"""Predefined queries over a directory of tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Each subpackage defines its queries in `queries.py`. The accompanying `.sql` files are DuckDB reference
implementations, independent of the operators, and the tests check that both produce the same results.
"""
