"""Job outputs as versions: every run writes a folder of its own.

A run never overwrites what an earlier one wrote, so results that are being read stay whole,
and a failed run changes nothing. A version counts once its last part is complete.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def next_version(folder: str) -> str:
    """Folder for the outputs of a new run; later runs sort after earlier ones."""
    return f"{folder.rstrip('/')}/v={time.time_ns():020d}"


def current_version(spark: SparkSession, folder: str, last_part: str) -> str | None:
    """Folder of the newest version whose ``last_part`` was written in full, if any."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/v=*/{last_part}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    versions = sorted(str(status.getPath().getParent().getParent()) for status in found)
    return versions[-1] if versions else None
