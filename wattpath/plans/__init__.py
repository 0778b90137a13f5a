"""Predefined queries over a directory of the standard tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Plans
that persist output write it to a new subdirectory of the session's shared checkpoint directory;
call the underlying job to choose the output path. The ``*_sql`` modules provide equivalent DuckDB
SQL queries as an independent check.
"""
