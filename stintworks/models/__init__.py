"""Models fitted on Spark. State that scales with the data, such as per-driver estimates, stays in DataFrames."""
