"""DataFrame transformations and models. Operators take DataFrames and are independent of input paths."""
