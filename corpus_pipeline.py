"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes
every stage's result and reads it again as the next one's documents, so a lost
executor costs one stage at most.  All but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_pairs, language_id, packing, secret_scan, similar_texts, toxicity
from strata.session import work_dir
from strata.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those that no language's model explains."""
    models = language_id.train(docs)
    return docs.where(language_id.identify(F.col("text"), models)["accepted"])


def civil_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose score counts as toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.TOXIC)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Of rows that repeat both id and text one stays; rows without an id all stay.
    Different texts under one id are judged each on its own.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("written")))
    found = similar_texts.similar_texts(docs.select(row.alias("row"), "text"), "row").groupBy("row", "class_id").agg(
        F.count(F.lit(1)).alias("rows")).where("class_id <> row or rows > 1").checkpoint()
    once = docs.join(found, row == found["row"], "left_anti")
    repeated = docs.join(found.where("class_id = row"), row == found["row"], "left_semi")
    return once.select(docs.columns).union(repeated.select(docs.columns).dropDuplicates(["doc_id", "text"]))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mask; all documents stay."""
    into = "secrets" + "_" * max(map(len, docs.columns))
    models = secret_scan.train(secret_scan.samples(docs))
    found = secret_scan.find_secrets(docs, models, into=into)
    clean = found.withColumn("text", secret_scan.masked(F.col("text"), F.col(into))).drop(into)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of sequences of 4096 tokens, with their token ids."""
    return packing.pack_documents(docs, byte_pairs.vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("languages", known_languages),
    ("toxicity", civil_texts),
    ("near duplicates", distinct_texts),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    target = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
