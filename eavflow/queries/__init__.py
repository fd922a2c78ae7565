"""Named queries over a folder of market tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs from that folder,
and returns a DataFrame. Jobs that write do so into a fresh lake under the session's shared
work folder and return what a user checks after such a run (usually the table after the run,
or the rows the run appended). Where plain SQL can state a query's result, the SQL is kept
beside it as a constant, written for DuckDB over views named like the tables; the tests compare
the two.
"""
