"""Named end-to-end jobs. Each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
