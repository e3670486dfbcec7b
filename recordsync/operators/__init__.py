"""Storage-agnostic operators that take DataFrames as input."""
