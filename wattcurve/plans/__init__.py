"""Batch jobs.

A job is a function ``job(spark, data_dir, **options) -> DataFrame``. It reads the input tables
in ``data_dir``, applies operators, writes its outputs and returns its result. The options are
``output_dir`` and ``settings``; see :class:`wattcurve.run.RunContext`.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL queries, used by the tests.
"""
