"""Streaming ingest of bibliography dump chunks as they arrive.

Each chunk holds whole records, so every chunk is parsed on its own, exactly as in the batch scan.  Three queries share
the source, all planned as built-in streaming operators:

* Publications: a streaming aggregate keeps, per ``(kind, pubkey)``, the
  record with the lowest ``(seq, pos)`` in the state store.  In update mode
  each micro-batch emits the keys it touched; a key is new exactly when no
  earlier micro-batch has stored it, whatever order the chunks arrive in.  Only
  new keys are appended, so a stored key is never replaced by another record.
* Authorship: pairs are deduplicated by the streaming ``dropDuplicates`` on
  ``(pubkey, author)`` and appended.
* Rejects: keyless records are appended, with no state.

Each micro-batch writes its own ``batch_id=N`` folders once (see
``strata.streaming.runner.write_batch``), so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from strata import bibliography as bib
from strata.sources.xml_records import parse_records
from strata.streaming.runner import (BATCH_COLUMN, all_rows, all_rows_with_batch, appended,
                                     run_available, write_batch)

CHUNK_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                             T.StructField("dump", T.StringType()),
                             T.StructField("chunk", T.BinaryType())])
PUBLICATION_SCHEMA = T.StructType([T.StructField("kind", T.StringType()),
                                   T.StructField("pubkey", T.StringType()),
                                   T.StructField("title", T.StringType()),
                                   T.StructField("venue", T.StringType()),
                                   T.StructField("year", T.IntegerType())])
AUTHORSHIP_SCHEMA = T.StructType([T.StructField("pubkey", T.StringType()),
                                  T.StructField("author", T.StringType())])
REJECT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                              T.StructField("pos", T.IntegerType()),
                              T.StructField("kind", T.StringType()),
                              T.StructField("title", T.StringType()),
                              T.StructField("year", T.IntegerType()),
                              T.StructField("reason", T.StringType())])


def _write_new_keys(out: str):
    def write(firsts: DataFrame, batch_id: int) -> None:
        stored = (all_rows_with_batch(firsts.sparkSession, f"{out}/publications", PUBLICATION_SCHEMA)
                  .where(F.col(BATCH_COLUMN) < batch_id).select("kind", "pubkey"))
        new = firsts.join(stored, ["kind", "pubkey"], "left_anti")
        write_batch(new.select("kind", "pubkey", "first.title", "first.venue", "first.year"),
                    f"{out}/publications", batch_id)
    return write


def ingest_writers(chunks: DataFrame, out: str) -> list[DataStreamWriter]:
    """Writers for the publication, authorship and rejects tables under ``out``."""
    records = parse_records(chunks.select("seq", "chunk"))
    kept = bib.kept_records(records)
    firsts = (kept.select("kind", "pubkey", "seq",
                          F.struct("seq", "pos", "title",
                                   F.when(F.col("kind") == "article", F.col("journal"))
                                   .otherwise(F.col("booktitle")).alias("venue"),
                                   "year").alias("record"))
              .groupBy("kind", "pubkey")
              .agg(F.min("record").alias("first")))
    publications = (firsts.writeStream.outputMode("update")
                    .foreachBatch(_write_new_keys(out))
                    .option("checkpointLocation", f"{out}/_checkpoints/publications"))
    pairs = (kept.select("pubkey", F.explode("authors").alias("author"))
             .where(F.col("author") != "")
             .dropDuplicates(["pubkey", "author"]))
    authorship = appended(pairs, f"{out}/authorship", f"{out}/_checkpoints/authorship")
    rejects = appended(bib.rejects(records), f"{out}/rejects", f"{out}/_checkpoints/rejects")
    return [publications, authorship, rejects]


def ingest_available(chunks: DataFrame, out: str) -> None:
    """Consume every chunk available now (resuming from the checkpoint), then stop."""
    run_available(ingest_writers(chunks, out))


def current_publications(spark: SparkSession, out: str) -> DataFrame:
    """``(kind, pubkey, title, venue, year)``: one row per stored key and kind."""
    return all_rows(spark, f"{out}/publications", PUBLICATION_SCHEMA)


def current_authorship(spark: SparkSession, out: str) -> DataFrame:
    return all_rows(spark, f"{out}/authorship", AUTHORSHIP_SCHEMA)


def current_rejects(spark: SparkSession, out: str) -> DataFrame:
    return all_rows(spark, f"{out}/rejects", REJECT_SCHEMA)
