"""Training-data jobs over a folder of tables.

Each job takes ``(spark, folder)`` and reads ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_pairs, filter_audit, language_id, license_scan, nearest_vectors, packing, resharding, secret_scan,
                        similar_texts, similar_vectors, token_alignment, toxicity)
from strata.sources.tables import read_table


def id_remainder(divisor: int) -> Column:
    """Where a document falls when ids are dealt out by the CRC of their decimal text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_remainder(4) == 2
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.encode_decode(docs, byte_pairs.vocabulary_path("byte_bpe_50k.json")).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), byte_pairs.vocabulary_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "sequence_tokens")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document, and a digest of those with a fixed form."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.samples(docs)))
    fixed = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.FIXED],
        F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(5) == 0
    models = language_id.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), models).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document: word 5-grams, Jaccard similarity of 0.8."""
    return similar_texts.similar_texts(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest_vectors.nearest(read_table(spark, folder, "embeddings"), F.pmod("vec_id", F.lit(50)) == 0)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors of one label with a cosine of 0.98 or more; one of each component is kept."""
    found = similar_vectors.similar_vectors(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Documents that were sharded by source, moved to shards of equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    by_source = F.pmod(F.xxhash64("source"), F.lit(shards))
    moved = resharding.reshard(docs, by_source, shards)
    return moved.rows.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: places of the fixed phrases, and the labels that all rules find."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = license_scan.find_licenses(docs)
    fixed = F.filter("licenses", lambda d: d["firm"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id", license_scan.word_count(F.col("text")).alias("n_words"), F.size(fixed).cast("long").alias("n_base"),
        F.array_min(F.transform(fixed, lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(fixed, lambda d: d["start"])).cast("long").alias("last_word"),
        labels(fixed).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        license_scan.certainty(F.col("licenses")).alias("score"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source's documents, in all 120 orders."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual each correspondence is."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    paths = [byte_pairs.vocabulary_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = token_alignment.align(docs, *paths, written=True)
    digest = F.when(F.col("aligned.n_groups") > 0, F.sha2(F.col("aligned.groups").cast("binary"), 256)).otherwise("")
    scored = token_alignment.link_scores(found.select(
        "doc_id", "aligned.n_a", "aligned.n_b", "aligned.n_groups", digest.alias("groups_sha256"), "aligned.links"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
