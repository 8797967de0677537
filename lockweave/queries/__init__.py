"""Predefined queries over a directory of lock datasets, each a function of ``(spark, data_dir)``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the queries that SQL can
express. The tests compare their results.
"""
