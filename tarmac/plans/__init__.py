"""Named queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse directory. Queries that run a job write to a new directory in the shared
workspace; call the job in ``tarmac.jobs`` or ``tarmac.streaming`` directly to set persistent paths.

Each module has a companion ``<module>_sql`` with equivalent reference queries in DuckDB SQL, which
are used only by the tests.
"""
