"""Running streaming jobs and reading the tables they keep current.

Every stateful job writes through ``write_batch``: micro-batch N writes a new
folder ``<table>/batch_id=N/attempt=<id>``, and Spark's commit marks it
complete with ``_SUCCESS``.  The source offsets and the operator state are
checkpointed by Spark, and a batch replayed after a failure reads the same
input; if an attempt of that batch already completed, the replay writes
nothing, and readers take one completed attempt per batch and ignore
unfinished ones.  So a restart neither skips nor repeats input, and nothing
already written is ever deleted.

Jobs in update mode write, per micro-batch, the current value of every key the
batch touched; ``latest_rows`` reads the table as it stands by taking each
key's row from its highest batch.  Jobs that only ever add rows are read whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, path: str, schema: T.StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream; files added later arrive as new input."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _glob(spark: SparkSession, pattern: str) -> list:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.globStatus(hpath) or [])


def _completed_attempts(spark: SparkSession, table: str, batch: str = "*") -> list[str]:
    """One completed attempt folder per micro-batch of ``table`` (the first by name)."""
    chosen: dict[str, str] = {}
    for status in _glob(spark, f"{table}/{BATCH_COLUMN}={batch}/attempt=*/_SUCCESS"):
        attempt = status.getPath().getParent()
        key, path = attempt.getParent().toString(), attempt.toString()
        if key not in chosen or path < chosen[key]:
            chosen[key] = path
    return sorted(chosen.values())


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless an attempt of that batch already completed.

    A replayed batch is still computed in full (into the no-op sink), since the
    stateful operators of the query commit their state as its tasks finish.
    """
    if _completed_attempts(df.sparkSession, table, str(batch_id)):
        df.write.format("noop").mode("append").save()
        return
    df.write.parquet(f"{table}/{BATCH_COLUMN}={batch_id}/attempt={uuid.uuid4().hex}")


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch once (see ``write_batch``)."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def keyed_updates(df: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Update-mode writer of a streaming aggregate into ``table``."""
    return (df.writeStream.outputMode("update")
            .foreachBatch(batch_writer(table))
            .option("checkpointLocation", checkpoint))


def appended(df: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Append-mode writer of new rows into ``table`` (one folder per micro-batch)."""
    return (df.writeStream.outputMode("append")
            .foreachBatch(batch_writer(table))
            .option("checkpointLocation", checkpoint))


def run_available(writers: list[DataStreamWriter]) -> None:
    """Process all input available now, then stop; raises if any query failed."""
    queries = [w.trigger(availableNow=True).start() for w in writers]
    for q in queries:
        q.awaitTermination()


def _read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType()),
                                                     T.StructField("attempt", T.StringType())])
    attempts = _completed_attempts(spark, table)
    if not attempts:
        return spark.createDataFrame([], with_batch).drop("attempt")
    return (spark.read.schema(with_batch).option("basePath", table).parquet(*attempts)
            .drop("attempt"))


def all_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every row an append-mode job has written."""
    return _read(spark, table, schema).drop(BATCH_COLUMN)


def all_rows_with_batch(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every row written, with the ``batch_id`` that wrote it."""
    return _read(spark, table, schema)


def latest_rows(spark: SparkSession, table: str, schema: T.StructType,
                keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that wrote it.

    ``max_by`` combines map-side, so a key written by many batches is no hot task.
    """
    rows = _read(spark, table, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))
