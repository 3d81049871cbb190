"""End-to-end jobs: each ``job(spark, data_dir)`` reads the tables in
``data_dir`` and returns its report as a DataFrame."""
