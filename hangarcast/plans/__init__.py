"""Jobs and reports. Each takes a SparkSession and a directory of fleet tables and returns a DataFrame.

Jobs that write data also take an `output` directory. If it is omitted, they write to a new directory
under `spark.checkpoint.dir`; rerunning with the same directory resumes or updates the existing output.

A module's `_sql` counterpart holds reference implementations in plain DuckDB SQL, written for
clarity rather than speed. The tests compare each job's results against its reference query.
"""
