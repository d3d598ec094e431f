"""Reports: lazy DataFrame plans over purchase rows and landing lines.

Each module holds the ``DataFrame -> DataFrame`` reports of one area, a
``*_from_tables(spark, data_dir)`` entry point per report that reads the stored
tables, and, where a report's result can be stated in plain SQL, that SQL as a
module constant (DuckDB dialect, over views named after the tables) which the
tests use as an independent check.
"""
