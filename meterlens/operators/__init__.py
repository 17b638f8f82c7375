"""DataFrame operators that depend on column names but not on table names or input paths."""
