"""Jobs and reports, with one package per domain.

Functions follow one of three signatures:

* ``f(dataframes, options)`` implements the transformation for any DataFrames with the required columns.
* ``run_f(spark, inputs, out_dir, options)`` is an end-to-end job that reads files and writes its outputs.
* ``f(spark, data_dir)`` runs either of these with default options on a directory of Parquet tables.

Each package's ``sql`` module contains equivalent DuckDB queries, and the tests compare the results.
"""
