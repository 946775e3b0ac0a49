"""Built-in jobs over a directory of input tables, each a function of (spark, data_dir).

Jobs compose the library using the settings in `inputs`. Jobs that write output use a new directory
under `spark.checkpoint.dir` and read their result back from it. Where a result can be specified
exactly, `sql/<name>.sql` holds a DuckDB reference query, and the tests compare the two.
"""
