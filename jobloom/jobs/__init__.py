"""Built-in jobs for a person registry, its activity log and related file deliveries.

Each job takes a session and the table directory, and returns its result. Jobs that write output accept an optional
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job ``x`` can be expressed in
plain SQL, the ``X_SQL`` constant below it holds the equivalent DuckDB query, and the tests compare their results.
"""
