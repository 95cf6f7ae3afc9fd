"""Jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file named after a function defines its expected result in
DuckDB SQL, and the tests check the function against it.
"""
