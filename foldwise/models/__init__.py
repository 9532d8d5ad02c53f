"""Rating and diagnosis prediction models. State that scales with the data stays in DataFrames."""
