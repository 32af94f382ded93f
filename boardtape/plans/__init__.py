"""Entry points that each take a SparkSession and a folder of tables, and return a DataFrame.

Reports take a ``folder``, which is either a warehouse or a set of plain ``<table>.parquet`` inputs. Jobs
take a read-only ``source`` and a ``target`` warehouse to maintain; without a target they do a
dry run in scratch space. The ``sql`` folder contains reference SQL queries for most entry points,
and the tests check that both return the same results.
"""
