"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.session import new_run_folder

#: Most bytes of texts that go to Python at once.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table stored at ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder shared by the cluster and read it back.

    Later steps then read the files instead of repeating the work, also after
    an executor is lost, and values such as row positions stay as written.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def row_blocks(rows: int, per_block: int) -> int:
    """How many blocks of about ``per_block`` rows hold ``rows`` rows."""
    return max(1, -(-rows // per_block))


def text_udf(returns: str):
    """A pandas UDF for texts of any length: from now on the session's batches
    are bounded by bytes, not only by rows, so that a worker's memory is too."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return F.pandas_udf(returnType=returns)
