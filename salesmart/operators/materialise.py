"""Cut lineage by writing an intermediate result as Parquet in the shared work folder.

Used where a result is read several times (compared line versions feed every
build) or must not change between reads (surrogate keys).  The folder lives
under the session's ``spark.checkpoint.dir``, which a cluster points at
shared storage, so a lost executor never loses the data.  Reading Parquet
back is vectorised and gives the planner real sizes for join decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.session import work_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint directory and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
