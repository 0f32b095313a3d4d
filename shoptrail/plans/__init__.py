"""Ready-to-run queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A plan binds an analysis or a job to the input tables and to default parameters. Jobs write to their own
scratch directory, so a plan never modifies its input. To run a job against persistent locations, call it
directly or use the CLI.
"""
