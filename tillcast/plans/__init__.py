"""Jobs over an input folder: each function takes (spark, data_dir[, parameters]), reads the
raw tables it needs from ``data_dir`` and returns the job's result as a DataFrame."""
