"""Jobs: each public function takes (spark, folder) and returns the result
DataFrame lazily; the folder holds the input tables as ``<name>.parquet``."""
