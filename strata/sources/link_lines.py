"""Adjacency text: ``SRC: DST DST …`` lines into link rows and rejects.

Each line is parsed on its own, so parsing runs in the scan stage with no
shuffle and does not depend on how the file is split.  A line is split at its
first ``:``; the source is the trimmed text before it and the targets are the
non-empty tokens after it, separated by runs of spaces and tabs.  Invalid
tokens are skipped one by one (and can be quarantined with ``link_rejects``);
repeated links and self-links are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_page_id, trim_space


def _split_lines(lines: DataFrame) -> DataFrame:
    """Per line: whether it has a colon, the trimmed source text and its tokens."""
    line = F.col("line")
    colon = F.instr(line, ":")
    return lines.select(
        "line_no",
        line.alias("line"),
        (colon > 0).alias("has_colon"),
        trim_space(F.substring_index(line, ":", 1)).alias("src_text"),
        F.filter(F.split(F.expr("substr(line, instr(line, ':') + 1)"), "[ \t]+", -1),
                 lambda t: t != "").alias("tokens"),
    )


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """One row per valid link occurrence: ``line_no, pos, src, dst``.

    ``pos`` is the 0-based position among the line's non-empty tokens, valid or
    not, so a row is identified by ``(line_no, pos)``.
    """
    parsed = _split_lines(lines).where(F.col("has_colon") & is_page_id(F.col("src_text")))
    return (parsed
            .select("line_no", F.col("src_text").try_cast("bigint").alias("src"),
                    F.posexplode("tokens").alias("pos", "token"))
            .where(is_page_id(F.col("token")))
            .select("line_no", F.col("pos").cast("int").alias("pos"), "src",
                    F.col("token").try_cast("bigint").alias("dst")))


def sources_with_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, src, dsts)`` for every line with a valid source.

    ``dsts`` holds the line's valid targets and may be empty, so sources whose
    lines carry no valid target are kept.
    """
    parsed = _split_lines(lines).where(F.col("has_colon") & is_page_id(F.col("src_text")))
    return parsed.select(
        "line_no",
        F.col("src_text").try_cast("bigint").alias("src"),
        F.transform(F.filter("tokens", lambda t: is_page_id(t)),
                    lambda t: t.try_cast("bigint")).alias("dsts"))


def link_rejects(lines: DataFrame) -> DataFrame:
    """One row per unreadable line or token: ``line_no, reason, pos, token``.

    * ``no_colon``: a line that is not only white space and has no ``:``;
      token is the trimmed line, pos -1.
    * ``bad_source``: the text before the colon is not a valid id; token is
      that text trimmed, pos -1.
    * ``bad_target``: an invalid target token of a line with a valid source;
      token as written, pos its position among the non-empty tokens.
    """
    split = _split_lines(lines)
    line_level = split.where(
        (~F.col("has_colon") & (trim_space(F.col("line")) != ""))
        | (F.col("has_colon") & ~is_page_id(F.col("src_text")))
    ).select(
        "line_no",
        F.when(F.col("has_colon"), F.lit("bad_source")).otherwise(F.lit("no_colon")).alias("reason"),
        F.lit(-1).alias("pos"),
        F.when(F.col("has_colon"), F.col("src_text")).otherwise(trim_space(F.col("line"))).alias("token"),
    )
    token_level = (split.where(F.col("has_colon") & is_page_id(F.col("src_text")))
                   .select("line_no", F.posexplode("tokens").alias("pos", "token"))
                   .where(~is_page_id(F.col("token")))
                   .select("line_no", F.lit("bad_target").alias("reason"),
                           F.col("pos").cast("int").alias("pos"), "token"))
    return line_level.unionByName(token_level)
