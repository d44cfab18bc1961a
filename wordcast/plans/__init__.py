"""Predefined jobs that run on a data directory (see `wordcast.sources.tables`).

Every job is a function of (spark, data_dir) that returns its result. Jobs that also write files take a new output
directory as `out`; if it is omitted, the files go to scratch storage and last for the lifetime of the application.

Each module has a companion `<module>_sql` with reference DuckDB queries that the tests compare the results against.
"""
