"""One function per job or report, each taking a SparkSession and a directory of input tables.

The inputs are never modified: jobs that write get their own store or table under the checkpoint
directory, and the function returns their output. Where a result can be expressed in DuckDB, a
``*_SQL`` constant next to the function holds the reference query, and the tests compare the two.
"""
