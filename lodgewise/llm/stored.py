"""Cutting lineage between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgewise.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from the files, survive lost executors without
    recomputing, and are planned with the true size of the data.
    """
    path = new_work_dir(df.sparkSession, purpose) + "/rows"
    # zstd works in small heap buffers; snappy's lie outside the heap and pile up over many short tasks
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
