"""Built-in jobs, organised by domain.

A job is a function that takes a SparkSession and a directory of input tables and returns its main result. Jobs that
write output also take ``out_dir``. A ``.sql`` file next to a job contains the equivalent SQL query.
"""
