"""Job definitions.

Each job takes a SparkSession and an input data directory, and returns a DataFrame. Jobs that write
data also take `output`, which defaults to a new path under the session's shared directory. Jobs can
be chained by passing one job's `output` as the next job's input directory.

Most modules have a companion `*_sql` module with a reference implementation in DuckDB SQL. The tests
compare their results.
"""
