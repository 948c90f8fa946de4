"""Bibliography tables and reports from parsed publication records.

Records come from ``strata.sources.xml_records.parse_records``.  Articles and
inproceedings are kept when they carry a non-empty key; a key's first record in
file order (lowest ``(seq, pos)``) wins.  First-wins is an aggregate
(``min_by`` over the position), which combines map-side, so a key repeated
many times never gathers its records in one task.  Authorship pairs come from
every kept record, repeats included, so authors named only in a repeated
record still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.xml_text import hide_sections, xml_text
from strata.operators.components import connected_components
from strata.operators.pagerank import prepare_graph, run_pagerank
from strata.session import checkpoint_root
from strata.operators.topk import top_k

KEPT_KINDS = ("article", "inproceedings")


def has_key() -> Column:
    return F.coalesce(F.trim(F.col("pubkey")) != "", F.lit(False))


def kept_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind").isin(*KEPT_KINDS) & has_key())


def publications(records: DataFrame) -> DataFrame:
    """The first record of each kind and key as ``(kind, pubkey, title, venue, year)``."""
    venue = F.when(F.col("kind") == "article", F.col("journal")).otherwise(F.col("booktitle"))
    first = F.min_by(F.struct("title", venue.alias("venue"), "year"), F.struct("seq", "pos"))
    return kept_records(records).groupBy("kind", "pubkey").agg(first.alias("f")).select("kind", "pubkey", "f.*")


def _first_per_key(records: DataFrame, kind: str, venue: str) -> DataFrame:
    return (publications(records.where(F.col("kind") == kind))
            .select("pubkey", "title", F.col("venue").alias(venue), "year"))


def articles(records: DataFrame) -> DataFrame:
    return _first_per_key(records, "article", "journal")


def inproceedings(records: DataFrame) -> DataFrame:
    return _first_per_key(records, "inproceedings", "booktitle")


def authorship(records: DataFrame) -> DataFrame:
    return (kept_records(records)
            .select("pubkey", F.explode("authors").alias("author"))
            .where(F.col("author") != "")
            .distinct())


def rejects(records: DataFrame) -> DataFrame:
    """Articles and inproceedings without a usable key."""
    return (records.where(F.col("kind").isin(*KEPT_KINDS) & ~has_key())
            .select(*[c for c in records.columns if c == "dump"], "seq", "pos", "kind", "title", "year",
                    F.lit("missing_key").alias("reason")))


def record_faults(records: DataFrame) -> DataFrame:
    """What is wrong with records that have a ``bad_year`` column: ``dump, seq, pos, kind, fault, value``.

    ``missing_key`` is an article or inproceedings without a usable key, ``bad_year`` a
    year of any record that isn't a number; a record may have both.
    """
    keyless = F.when(F.col("kind").isin(*KEPT_KINDS) & ~has_key(), F.struct(F.lit("missing_key").alias("fault"), F.lit(None).cast("string").alias("value")))
    year = F.when(F.col("bad_year").isNotNull(), F.struct(F.lit("bad_year").alias("fault"), F.col("bad_year").alias("value")))
    return records.select("dump", "seq", "pos", "kind", F.explode(F.array_compact(F.array(keyless, year))).alias("f")).select(
        "dump", "seq", "pos", "kind", "f.*")


def stored_changes(stored: DataFrame, current: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Rows of the stored table ``name`` that the current one has lost or gives differently.

    ``status`` is ``withdrawn`` or ``changed``; three flags say which fields differ,
    where NULL equals only NULL.  Tables without further fields can't change.
    """
    fields = [c for c in stored.columns if c not in keys]
    now = current.select(*keys, F.struct(F.lit(1), *fields).alias("now"))
    flags = [~F.col(f).eqNullSafe(F.col("now")[f]) for f in fields] or [F.lit(False)] * 3
    found = stored.join(now, keys, "left").withColumn("status", F.when(F.col("now").isNull(), "withdrawn").when(
        flags[0] | flags[1] | flags[2], "changed")).where("status is not null")
    return found.select(
        F.lit(name).alias("table_name"), "pubkey", (F.col("author") if "author" in keys else F.lit(None).cast("string")).alias("author"), "status",
        *[F.when(F.col("status") == "changed", flag).alias(f) for flag, f in zip(flags, ("title_differs", "venue_differs", "year_differs"))])


def publications_with_authors(publications: DataFrame, pairs: DataFrame) -> DataFrame:
    """Publications with their authors' names in order; an empty list if there are none."""
    listed = pairs.groupBy("pubkey").agg(F.array_sort(F.collect_set("author")).alias("authors"))
    return publications.join(listed, "pubkey", "left").select(
        "kind", "pubkey", "title", "venue", "year", F.coalesce("authors", F.array().cast("array<string>")).alias("authors"))


def author_name_decode(raw_authors: DataFrame) -> DataFrame:
    """Distinct raw author texts with their decoded name and occurrence count."""
    return (raw_authors.groupBy("raw").agg(F.count(F.lit(1)).alias("occurrences"))
            .select("raw", xml_text(hide_sections(F.col("raw"))).alias("name"), "occurrences"))


def duplicate_pubkeys(records: DataFrame) -> DataFrame:
    """Keys used by two or more records of one kind, and whether the records disagree.

    Disagreement is found with min/max comparisons, so no group's titles or
    author sets are ever collected.
    """
    author_set = F.array_sort(F.array_distinct(F.col("authors")))
    return (kept_records(records)
            .groupBy("kind", "pubkey")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("seq").alias("first_seq"),
                 ((F.min("title") != F.max("title"))
                  | ((F.count("title") > 0) & (F.count("title") < F.count(F.lit(1))))).alias("titles_differ"),
                 (F.min(author_set) != F.max(author_set)).alias("authors_differ"))
            .where(F.col("records") >= 2)
            .select("kind", "pubkey", "records", "first_seq",
                    F.coalesce("titles_differ", F.lit(False)).alias("titles_differ"),
                    F.coalesce("authors_differ", F.lit(False)).alias("authors_differ")))


def record_kind_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("pubkey").alias("with_key"),
        F.sum(F.size("authors")).cast("bigint").alias("author_names"))


def author_publication_counts(pairs: DataFrame) -> DataFrame:
    """Publications per author, from distinct pairs."""
    return pairs.groupBy("author").agg(F.count("pubkey").alias("publications"))


def top_authors(pairs: DataFrame, k: int = 20) -> DataFrame:
    counts = author_publication_counts(pairs)
    return top_k(counts, [F.col("publications").desc(), F.col("author").asc()], k)


def coauthor_pairs(pairs: DataFrame) -> DataFrame:
    """Unordered author pairs with their number of shared publications.

    The output holds every pair of a publication's authors, so its size is the
    sum of squared author counts; that is the result, not an intermediate.
    """
    a = pairs.select("pubkey", F.col("author").alias("author_a"))
    b = pairs.select("pubkey", F.col("author").alias("author_b"))
    return (a.join(b, "pubkey").where(F.col("author_a") < F.col("author_b"))
            .groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("shared")))


def coauthor_pagerank(spark: SparkSession, pairs: DataFrame, rounds: int = 10,
                      damping: float = 0.85, total: float = 100.0) -> DataFrame:
    """PageRank over authors, one link each way per coauthor pair.

    A publication links its authors as a group, so its pairs are not made in each round.
    Only pairs with several common publications are listed, to count them once.
    """
    checkpoint_root(spark)
    pairs = pairs.checkpoint(eager=True)
    a, b = F.col("author_a"), F.col("author_b")
    again = author_publication_counts(pairs).where("publications > 1")
    repeats = coauthor_pairs(pairs.join(again, "author", "left_semi")).where("shared > 1")
    both = (repeats.select((1 - F.col("shared")).alias("w"), F.explode(F.array(
        F.struct(a.alias("src"), b.alias("dst")), F.struct(b.alias("src"), a.alias("dst")))).alias("link")).select("link.*", "w"))
    nodes = pairs.select(F.col("author").alias("id")).distinct()
    graph = prepare_graph(spark, nodes, both, closed=True, groups=pairs.select(F.col("author").alias("id"), F.col("pubkey").alias("group")))
    ranks, _ = run_pagerank(spark, graph, rounds, damping, total)
    return ranks.select(F.col("id").alias("author"), "rank")


def venue_year_counts(records: DataFrame) -> DataFrame:
    return publications(records).groupBy("kind", "venue", "year").agg(F.count(F.lit(1)).alias("publications"))


def author_active_years(records: DataFrame) -> DataFrame:
    """First, last and number of years with a publication; ``records`` is read twice."""
    return (authorship(records).join(publications(records).select("pubkey", "year"), "pubkey", "left")
            .groupBy("author")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.countDistinct("year").alias("active_years")))


def approx_distinct_authors(spark: SparkSession, records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct author names per kind (HLL sketches, ~0.8% standard error); ``records`` is read twice."""
    est = (authorship(records).join(publications(records).select("kind", "pubkey"), "pubkey")
           .groupBy("kind")
           .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_config_k)))
                .cast("bigint").alias("authors")))
    kinds = spark.createDataFrame([(k,) for k in KEPT_KINDS], "kind STRING")
    return kinds.join(est, "kind", "left").select(
        "kind", F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"))


def new_rows(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key is not stored yet (keys compared exactly)."""
    return incoming.join(stored.select(*keys), keys, "left_anti")


def coauthor_components(pairs: DataFrame) -> DataFrame:
    """Connected groups of authors linked by shared publications.

    Each author is linked to the first author by name of each of their
    publications, so a publication with n authors costs n links, not n^2 pairs.

    Columns: ``author``, ``component`` (the smallest author name of the
    group) and ``authors`` (the group's size).
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    first = pairs.groupBy("pubkey").agg(F.min("author").alias("first"))
    groups = connected_components(pairs.join(first, "pubkey").select("author", "first"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("authors"))
    return groups.join(sizes, "component").select(F.col("node").alias("author"), "component", "authors")
