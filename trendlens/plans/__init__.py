"""Named jobs over a data folder.

Each job takes ``(spark, data_dir)`` (plus keyword parameters with the
documented defaults), reads the tables it needs from ``data_dir`` and returns
a DataFrame. Jobs whose definition can be stated in SQL carry it as a
``*_SQL`` constant beside the code, over views named like the tables; the
tests run it in DuckDB and compare.
"""
