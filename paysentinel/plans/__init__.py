"""Runnable jobs: each takes ``(spark, base_dir)``, reads the monitoring
tables from ``base_dir`` and returns a lazy DataFrame."""
