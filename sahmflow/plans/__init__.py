"""Jobs: each takes (spark, data_dir) or explicit inputs and returns a DataFrame."""
