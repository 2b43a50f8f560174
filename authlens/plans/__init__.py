"""Whole jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame (jobs that must write, write
first and return what they wrote, read back).  Next to most of them sits
an SQL statement, over the same tables as views, that states the result
independently; the tests run it in DuckDB and compare.
"""
