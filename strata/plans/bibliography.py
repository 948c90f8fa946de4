"""Bibliography jobs over a folder holding ``pub_xml`` (and the stored tables).

``load_bibliography`` is the loading job: it parses a dump once, quarantines
keyless records, and appends to each stored table only the rows whose key is
not stored yet.  Stored rows are never rewritten, so a rerun adds nothing and a
run stopped part-way finishes the remaining rows when started again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import author_names
from strata import bibliography as bib
from strata.session import checkpoint_root, work_dir
from strata.sinks import path_exists, write_and_read, write_table
from strata.sources.tables import read_table
from strata.sources.xml_files import read_xml_chunks
from strata.sources.xml_records import parse_records, raw_author_texts

STORED_KEYS = {"articles": ["pubkey"], "inproceedings": ["pubkey"],
               "authorship": ["pubkey", "author"]}


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The dump's chunks, dealt to ``strata.parse.partitions`` tasks if that is set.

    Parsing costs far more than reading, so it pays for a dump in few large splits.
    """
    return _spread(read_table(spark, folder, "pub_xml").select("seq", "chunk"))


def _spread(chunks: DataFrame) -> DataFrame:
    partitions = chunks.sparkSession.conf.get("strata.parse.partitions", None)
    return chunks.repartition(int(partitions)) if partitions else chunks


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return parse_records(_chunks(spark, folder))


def _parsed_once(spark: SparkSession, folder: str) -> DataFrame:
    """The records, checkpointed for jobs that read them more than once."""
    checkpoint_root(spark)
    return _records(spark, folder).checkpoint(eager=True)


def xml_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder)


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return bib.articles(_records(spark, folder))


def inproceedings(spark: SparkSession, folder: str) -> DataFrame:
    return bib.inproceedings(_records(spark, folder))


def authorship(spark: SparkSession, folder: str) -> DataFrame:
    return bib.authorship(_records(spark, folder))


def bibliography_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keyless articles and inproceedings, written to a rejects table and returned."""
    out = out or work_dir(spark, "bibliography_rejects")
    return write_and_read(spark, bib.rejects(_records(spark, folder)), out)


def author_name_decode(spark: SparkSession, folder: str) -> DataFrame:
    return bib.author_name_decode(raw_author_texts(_chunks(spark, folder)))


def duplicate_pubkeys(spark: SparkSession, folder: str) -> DataFrame:
    return bib.duplicate_pubkeys(_records(spark, folder))


def record_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bib.record_kind_counts(_records(spark, folder))


def author_publication_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bib.author_publication_counts(authorship(spark, folder))


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    return bib.top_authors(authorship(spark, folder))


def coauthor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return bib.coauthor_pairs(authorship(spark, folder))


def coauthor_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return bib.coauthor_pagerank(spark, authorship(spark, folder))


def venue_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bib.venue_year_counts(_records(spark, folder))


def author_active_years(spark: SparkSession, folder: str) -> DataFrame:
    return bib.author_active_years(_parsed_once(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return bib.approx_distinct_authors(spark, _parsed_once(spark, folder))


def articles_to_insert(spark: SparkSession, folder: str) -> DataFrame:
    return bib.new_rows(articles(spark, folder), read_table(spark, folder, "stored_articles"),
                        ["pubkey"])


def inproceedings_to_insert(spark: SparkSession, folder: str) -> DataFrame:
    return bib.new_rows(inproceedings(spark, folder),
                        read_table(spark, folder, "stored_inproceedings"), ["pubkey"])


def authorship_to_insert(spark: SparkSession, folder: str) -> DataFrame:
    return bib.new_rows(authorship(spark, folder), read_table(spark, folder, "stored_authorship"),
                        ["pubkey", "author"])


STORED_SCHEMAS = {
    "articles": "pubkey STRING, title STRING, journal STRING, year INT",
    "inproceedings": "pubkey STRING, title STRING, booktitle STRING, year INT",
    "authorship": "pubkey STRING, author STRING",
}


def create_tables(spark: SparkSession, target: str) -> None:
    """Create the three stored tables under ``target`` as empty tables; existing ones are kept."""
    for name, schema in STORED_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{target}/{name}")


def _append_new_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append the rejects whose dump and position are not stored yet (a rerun adds none)."""
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        place = [c for c in ("dump", "seq", "pos") if c in rejects.columns and c in stored.columns]
        same = [rejects[c].eqNullSafe(stored[c]) for c in place]
        rejects = rejects.join(stored, same, "left_anti")
    rejects.write.mode("append").parquet(path)


def load_bibliography(spark: SparkSession, chunks: DataFrame, target: str) -> DataFrame:
    """Append a dump's new rows to the stored tables under ``target``.

    ``target`` holds Parquet tables ``articles``, ``inproceedings`` and
    ``authorship``; keyless records go to ``target/rejects``, told apart by the
    chunks' ``dump`` where they have one.  The dump is
    parsed once and checkpointed, then each table gets
    ``new rows = dump rows left-anti-joined with the stored keys``.  Because
    that set is recomputed from what is stored, a rerun adds nothing, and a run
    stopped after some tables (or part of one table's files) completes the rest
    without duplicates.

    Missing tables are created empty first, so a new target needs no set-up.

    Returns ``(table_name, rows_before, rows_added, rows_after)``.
    """
    checkpoint_root(spark)
    return load_records(spark, parse_records(_spread(chunks)).checkpoint(eager=True), target)


def load_records(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    """The loading job for records that are parsed and stored already, as they are read several times."""
    create_tables(spark, target)
    _append_new_rejects(spark, bib.rejects(records), f"{target}/rejects")
    candidates = {"articles": bib.articles(records), "inproceedings": bib.inproceedings(records),
                  "authorship": bib.authorship(records)}
    result = []
    for name, rows in candidates.items():
        path = f"{target}/{name}"
        stored = spark.read.parquet(path)
        before = stored.count()
        fresh = bib.new_rows(rows, stored, STORED_KEYS[name]).select(*stored.columns)
        fresh.write.mode("append").parquet(path)
        after = spark.read.parquet(path).count()
        result.append((name, before, after - before, after))
    return spark.createDataFrame(
        result, "table_name STRING, rows_before BIGINT, rows_added BIGINT, rows_after BIGINT")


def load_bibliography_strict(spark: SparkSession, chunks: DataFrame, target: str) -> DataFrame:
    """Load the dumps without a single fault into the stored tables under ``target``; return all faults of the others.

    Every record is checked before any is stored, and a dump with a fault adds no
    row.  Returns ``bibliography.record_faults``; without faults it is empty.
    """
    checkpoint_root(spark)
    records = parse_records(_spread(chunks), bad_years=True).checkpoint(eager=True)
    faults = bib.record_faults(records)
    faulty = faults.select(F.col("dump").alias("faulty")).distinct()
    sound = records.join(faulty, F.col("dump").eqNullSafe(F.col("faulty")), "left_anti").drop("bad_year")
    load_records(spark, sound, target)
    return faults


def bibliography_from_files(spark: SparkSession, path: str | list[str], out: str | None = None) -> DataFrame:
    """Read XML dump files of any size into tables; return the publications with their authors.

    Files count in the order of their paths, so the first record of a key is that of
    the first file.  ``out`` must be new; it gets ``articles``, ``inproceedings``,
    ``authorship`` and ``rejects``.
    """
    checkpoint_root(spark)
    out = out or work_dir(spark, "bibliography")
    records = parse_records(_spread(read_xml_chunks(spark, path))).checkpoint(eager=True)
    write_table(bib.rejects(records), f"{out}/rejects")
    placed = records.withColumn("seq", F.struct("dump", "seq"))
    pairs = write_and_read(spark, bib.authorship(placed), f"{out}/authorship")
    venues = {"article": ("articles", "journal"), "inproceedings": ("inproceedings", "booktitle")}
    tables = [write_and_read(spark, rows, f"{out}/{name}").select(F.lit(kind).alias("kind"), "pubkey", "title", F.col(venue).alias("venue"), "year")
              for (kind, (name, venue)), rows in zip(venues.items(), (bib.articles(placed), bib.inproceedings(placed)))]
    return bib.publications_with_authors(tables[0].union(tables[1]), pairs)


def stored_bibliography_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that the dump no longer has, or has with another title, venue or year."""
    records = _parsed_once(spark, folder)
    current = {"articles": bib.articles(records), "inproceedings": bib.inproceedings(records), "authorship": bib.authorship(records)}
    parts = [bib.stored_changes(read_table(spark, folder, f"stored_{name}"), rows, name, STORED_KEYS[name]) for name, rows in current.items()]
    return parts[0].union(parts[1]).union(parts[2])


def author_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Names that are spelled alike and share a publication or a coauthor."""
    return author_names.merge_candidates(authorship(spark, folder))


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                key_columns: list[str], batch_rows: int = 10_000) -> int:
    """Append ``df`` to a database table, committing about every ``batch_rows`` rows.

    Spark's JDBC writer commits once per partition, so the rows are spread over
    ``ceil(rows / batch_rows)`` partitions; a failed run leaves whole committed
    partitions behind, never part of a row.  Key columns are declared NOT NULL
    when Spark creates the table.  Returns the number of rows written.
    """
    keyed = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in key_columns)))
    n = keyed.count()
    parts = max(1, math.ceil(n / batch_rows))
    (keyed.repartition(parts).write.mode("append")
     .option("batchsize", str(batch_rows))
     .jdbc(url, table, properties=properties))
    return n


def export_bibliography_jdbc(spark: SparkSession, folder: str, url: str,
                             properties: dict[str, str] | None = None) -> DataFrame:
    """Append the dump's articles, inproceedings and authorship to a database."""
    records = parse_records(_chunks(spark, folder)).checkpoint(eager=True)
    tables = {"articles": bib.articles(records), "inproceedings": bib.inproceedings(records),
              "authorship": bib.authorship(records)}
    written = [(name, export_jdbc(rows, url, name, properties or {}, STORED_KEYS[name]))
               for name, rows in tables.items()]
    return spark.createDataFrame(written, "table_name STRING, rows_written BIGINT")


def coauthor_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of authors who share publications, with group sizes."""
    return bib.coauthor_components(authorship(spark, folder))
