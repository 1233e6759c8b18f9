"""Feed-agnostic operators that take DataFrames and return DataFrames or small summaries."""
