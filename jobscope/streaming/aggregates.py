"""Running per-occupation aggregates over rating rows that arrive as a stream.

The stream keeps, per key, the running sum and count of the ratings seen so
far (Spark's state store, recovered from the checkpoint location after a
stop). Each micro-batch writes the keys it changed, with their current totals,
to its own folder `batch=<id>`; a replayed batch overwrites its own folder, so
a restart never double counts. The current result is, per key, the totals of
the latest batch that touched it: the mean is their ratio, so it does not
depend on arrival order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobscope import config
from jobscope.functions import base_code, exact_sum
from jobscope.sources import SOURCES

OTHER_ELEMENT = "_other"
#: Input that one micro-batch takes at most (a single larger file is a batch of its own).
BATCH_BYTES = 8 * 1024**3


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def _source_stream(spark: SparkSession, source_dir: str, name: str, bytes_per_batch: int) -> DataFrame:
    """The table's files, whether `<name>*.parquet` are single files or folders of parts."""
    spec = SOURCES[name]
    return (
        spark.readStream.schema(spec.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{source_dir}/{name}*.parquet")
    )


def run_context_matrix_stream(
    spark: SparkSession, source_dir: str, checkpoint: str, sink: str,
    bytes_per_batch: int = BATCH_BYTES, available_now: bool = True,
) -> StreamingQuery:
    """Start the context-matrix stream over `work_context*.parquet` files under `source_dir`.

    State is kept per (code, element); elements outside the 26 index elements
    share one key per code, so every code with a CX rating is kept.
    """
    rows = _source_stream(spark, source_dir, "work_context", bytes_per_batch).filter(
        (F.col("scale_id") == config.CONTEXT_SCALE) & F.col("data_value").isNotNull()
    )
    element = F.when(F.col("element_id").isin(*config.CONTEXT_ELEMENTS), F.col("element_id")).otherwise(
        F.lit(OTHER_ELEMENT)
    )
    totals = (
        rows.select(base_code("soc_code").alias("soc"), element.alias("element"), "data_value")
        .groupBy("soc", "element")
        .agg(exact_sum("data_value").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_batch_writer(sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def context_matrix_from_updates(spark: SparkSession, sink: str) -> DataFrame:
    """The current context matrix from the stream's batch outputs: one row per code."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("soc", "element").agg(
        F.max_by(F.struct("total", "n"), F.col("batch")).alias("t")
    )
    means = [
        F.first(F.when(F.col("element") == e, F.col("t.total") / F.col("t.n")), ignorenulls=True).alias(
            config.context_column(e)
        )
        for e in config.CONTEXT_ELEMENTS
    ]
    return latest.groupBy("soc").agg(*means)


def run_observed_exposure_stream(
    spark: SparkSession, source_dir: str, checkpoint: str, sink: str,
    bytes_per_batch: int = BATCH_BYTES, available_now: bool = True,
) -> StreamingQuery:
    """Start the observed-exposure stream over `observed_exposure*.parquet` files under `source_dir`."""
    rows = _source_stream(spark, source_dir, "observed_exposure", bytes_per_batch)
    totals = (
        rows.select(base_code("occ_code").alias("soc"), "observed_exposure")
        .groupBy("soc")
        .agg(exact_sum("observed_exposure").alias("total"), F.count("observed_exposure").alias("n"))
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_batch_writer(sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def observed_exposure_from_updates(spark: SparkSession, sink: str) -> DataFrame:
    """Current mean observed exposure per code (null when every value is null)."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("soc").agg(F.max_by(F.struct("total", "n"), F.col("batch")).alias("t"))
    return latest.select("soc", F.try_divide(F.col("t.total"), F.col("t.n")).alias("observed_coverage"))
