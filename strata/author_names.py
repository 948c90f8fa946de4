"""Author names that probably mean one person.

Namesakes are told apart by a number of four digits behind the name.  Names with the
same letters, whatever their accents and case, are candidates when they share a
publication or a coauthor.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import checkpoint_root

NUMBER = r"\s+([0-9]{4})$"


@F.pandas_udf(T.StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Canonically decomposed, without nonspacing marks, in lower case."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").lower(),
                     na_action="ignore")


def name_number(name: Column) -> Column:
    """The number that tells namesakes apart, NULL if there is none."""
    return F.nullif(F.regexp_extract(name, NUMBER, 1), F.lit(""))


def merge_candidates(pairs: DataFrame) -> DataFrame:
    """Pairs of names from distinct ``(pubkey, author)`` rows, with what they share.

    Columns: ``author_a`` < ``author_b``, ``shared_publications``, ``shared_coauthors``.
    Names with different numbers are different people, so of many numbered namesakes
    only those that can be one person ever meet.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.select("pubkey", "author").checkpoint()
    names = pairs.select("author").distinct().select(
        "author", without_accents(F.regexp_replace("author", NUMBER, "")).alias("bare"), name_number(F.col("author")).alias("number")).checkpoint()
    plain, numbered = names.where("number is null"), names.where("number is not null")

    def meet(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return left.select(*keys, F.col("author").alias("x")).join(right.select(*keys, F.col("author").alias("y")), keys).select(
            F.least("x", "y").alias("author_a"), F.greatest("x", "y").alias("author_b")).where("author_a <> author_b")

    alike = meet(plain, names, ["bare"]).union(meet(numbered, numbered, ["bare", "number"])).distinct().checkpoint()
    each = alike.select(F.explode(F.array("author_a", "author_b")).alias("author")).distinct()
    works = pairs.join(each, "author", "left_semi")
    coauthors = works.join(pairs.withColumnRenamed("author", "other"), "pubkey").where("author <> other").select("author", "other").distinct()

    def shared(of: DataFrame, what: str, into: str) -> DataFrame:
        left, right = (of.select(F.col("author").alias(side), what) for side in ("author_a", "author_b"))
        return alike.join(left, "author_a").join(right, ["author_b", what]).groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias(into))

    # A name is never its own coauthor, so neither of the two can be one whom both share.
    found = shared(works, "pubkey", "shared_publications").join(
        shared(coauthors, "other", "shared_coauthors"), ["author_a", "author_b"], "full_outer")
    return found.select("author_a", "author_b", F.coalesce("shared_publications", F.lit(0)).alias("shared_publications"),
                        F.coalesce("shared_coauthors", F.lit(0)).alias("shared_coauthors"))
