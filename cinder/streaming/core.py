"""Stream sources and sinks.

Sources are folders of Parquet files read with a declared schema; every new file is new
input. Running results are published with ``foreachBatch``: each trigger overwrites the
result table with the complete current answer, so re-running a micro-batch after a failure
rewrites the same table (idempotent). Appended tables use Spark's file sink, whose commit
log makes every micro-batch land exactly once across restarts; a batch that feeds several
tables is written to a per-batch partition of each, which a re-run replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


FILES_PER_TRIGGER = 1000


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, glob: str | None = None,
                files_per_trigger: int | None = None, name: str = "line") -> DataFrame:
    """Stream the text lines of files appearing in ``folder`` as column ``name``."""
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder).withColumnRenamed("value", name)


def publish_complete(result: DataFrame, table_path: str | None, checkpoint: str,
                     finish: Callable[[DataFrame], DataFrame] | None = None,
                     available_now: bool = True, name: str | None = None,
                     sink: str = "table") -> StreamingQuery:
    """Run an aggregating stream in complete mode and emit the whole result on every
    trigger (optionally passed through ``finish`` first).

    ``sink="table"`` overwrites the Parquet table at ``table_path``; any other value names a
    Spark sink such as ``"console"`` for interactive runs (``finish`` then does not apply).
    """
    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint))
    if sink == "table":
        def publish(batch: DataFrame, batch_id: int) -> None:
            out = finish(batch) if finish else batch
            out.write.mode("overwrite").parquet(table_path)

        writer = writer.foreachBatch(publish)
    else:
        writer = writer.format(sink)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_files(rows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Append every micro-batch to a Parquet table, exactly once across restarts."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_batch_split(batch: DataFrame, batch_id: int,
                      outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Write one batch into partition ``batch_id=<id>`` of every output table."""
    batch.persist()
    try:
        for path, select in outputs.items():
            (select(batch).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))
    finally:
        batch.unpersist()


def append_split(rows: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                 checkpoint: str, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Append every micro-batch to several tables from one pass over the input.

    ``outputs`` maps a table path to the selection of the batch it receives. Each batch
    is computed once (persisted while it is written) and lands in partition
    ``batch_id=<id>`` of every table, written with dynamic partition overwrite: a batch
    re-run after a failure replaces its own partition, so no row is lost or doubled.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_split(batch, batch_id, outputs)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merge_stream(rows: DataFrame, merge: Callable[[DataFrame], None], checkpoint: str) -> None:
    """Hand every micro-batch to ``merge`` until all input is consumed.

    A batch that was cut off by a failure is handed over again after a restart, so ``merge`` must bear repeats.
    """
    run_to_end(rows.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(lambda batch, _id: merge(batch)).trigger(availableNow=True).start())


def table_stream(spark: SparkSession, data_dir: str, table: str, schema: T.StructType,
                 glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet data, whether it is stored as one file or as a folder of files.

    With ``glob`` the files of ``data_dir`` with matching names are streamed instead. Each micro-batch
    takes at most ``files_per_trigger`` files (``FILES_PER_TRIGGER`` if none is given).
    """
    # the braces make Spark look the path up as a pattern, which a file satisfies as well as a folder
    folder = data_dir if glob else f"{data_dir.rstrip('/')}/{table}.{{parquet}}"
    return file_stream(spark, folder, schema, glob, files_per_trigger or FILES_PER_TRIGGER)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of rows with ``schema`` written by :func:`append_split`; it may be empty."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to consume all input; re-raise their failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
