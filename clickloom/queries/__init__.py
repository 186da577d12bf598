"""Built-in queries: functions of ``(spark, data_dir)`` over a directory of the standard tables.

Queries that write output use a new work folder (see ``sources.workspace``) and return the written
data. Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL.
"""
