"""Built-in jobs. Each takes a SparkSession and the source data directory, and returns a DataFrame.

Other settings are keyword arguments. Jobs that write take ``store_dir``, the root directory of a
:class:`~porchlight.sources.store.Store`, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a job defines its expected result with default settings, in DuckDB SQL.
"""
