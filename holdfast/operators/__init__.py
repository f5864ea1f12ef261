"""Table-agnostic building blocks that take and return DataFrames."""
