"""The analyses. Each public function takes ``(spark, data_dir, ...)``, reads the
tables it needs from ``data_dir`` and returns a lazy DataFrame; the DataFrame-level
step is a separate function so other inputs (CSV files, streams) can reuse it."""
