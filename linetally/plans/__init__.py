"""Whole batch jobs over a folder of tables (``<data_dir>/<table>.parquet``)."""
