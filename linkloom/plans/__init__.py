"""Built-in queries over a directory of wiki tables, each a function of ``(spark, data_dir)``.

Queries that can be expressed in SQL have a DuckDB equivalent in a ``<NAME>_SQL`` constant in the
same module, and the tests compare the two. Queries that write files use a new directory under
``spark.checkpoint.dir``; the functions in ``linkloom.jobs`` take the output path as an argument.
"""
