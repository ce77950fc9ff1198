"""The jobs of one warehouse, which a survey service feeds with responses and contacts.

A job takes a session and the folder of the service's Parquet tables, and returns its result. Its
keyword arguments default to the runs of January and February 2024. `service` holds what the jobs
share. Each `*_sql` module states the results of its neighbour once more, in DuckDB's SQL and by
other means, for the tests to compare with.
"""
