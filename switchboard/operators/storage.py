"""Tables written once in the cluster's shared scratch folder and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchboard.session import scratch_path


def stored(frame: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write the frame as Parquet under the checkpoint folder and return the written table.

    Unlike a checkpoint it is compressed and columnar, later steps read only the columns they need, and
    neither a lost executor nor a second use computes it again. The files stay until the folder is cleared.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.option("compression", compression).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
