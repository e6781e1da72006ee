"""Runnable jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that persist output take ``output_dir`` or ``model_dir`` and write to its subdirectories.
If it is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""

from datetime import datetime

# Default "now" for jobs with a lookback window, fixed so that runs are reproducible.
# The CLI passes the current time instead.
SNAPSHOT_TIME = datetime(2024, 1, 31)
