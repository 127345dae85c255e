"""DataFrame operators and models. They accept DataFrames rather than input paths."""
