"""Named jobs. Each takes ``(spark, data_dir)``, reads the tables of that
folder (``<data_dir>/<table>.parquet``) and returns one result DataFrame.
Jobs whose result is a table of record also write it, through
:class:`loanlens.sources.TableStore`, and return the written table.

Each job that has a fixed answer carries a reference SQL text (a module
constant ending in ``_SQL``) over the same tables, used by the tests.
"""
