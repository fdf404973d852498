"""Jobs and reports, grouped by topic. Functions taking ``(spark, data_dir)`` read their inputs from ``data_dir``."""
