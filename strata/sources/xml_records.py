"""Publication records from a bibliography dump cut into chunks.

A dump is one XML document (ISO-8859-1) stored as ordered chunks
``(seq, dump, chunk)``; apart from the header and the closing root tag, every
chunk holds whole record elements.  Each chunk is therefore parsed on its own,
in the scan stage, with no shuffle and no single-reader bottleneck: a dump of
any size is parsed by as many tasks as it has file splits.

Parsing uses Java regular expressions through built-in functions: records are
the top-level elements of a chunk, fields are the elements inside a record, and
all text goes through ``xml_text``.  The DTD the dump names is never loaded;
HTML 4 named references are decoded from a fixed table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.xml_text import decode_references, hide_sections, show_sections, xml_text

# Attributes: quoted values may hold any character, '>' included.
_ATTRIBUTES = r"""\s(?:[^>"'/]++|"[^"]*+"|'[^']*+'|/(?!>))*+"""
# A record: element name, attributes, and content up to the matching close tag unless it closes itself.
_RECORD = rf"(?s)<([A-Za-z_][A-Za-z0-9_.:-]*+)({_ATTRIBUTES})?(?:/>|>(.*?)</\1\s*>)"
_KEY_DOUBLE = r"""(?:^|\s)key\s*=\s*"([^"]*)\""""
_KEY_SINGLE = r"""(?:^|\s)key\s*=\s*'([^']*)'"""


def element_pattern(name: str) -> str:
    """Content of every ``name`` element; one that closes itself is empty."""
    return rf"(?s)<{name}(?:{_ATTRIBUTES})?(?:/>|>(.*?)</{name}\s*>)"


def chunk_text(chunk: Column, encoding: str = "ISO-8859-1") -> Column:
    return F.decode(chunk, encoding)


def record_elements(chunks: DataFrame, root: str = "dblp", encoding: str = "ISO-8859-1") -> DataFrame:
    """One row per record element: ``seq, pos, kind, attrs, body``, with comments and CDATA sections hidden.

    ``pos`` is the 0-based order of the record within its chunk.  The root
    element's tags are removed first, so a chunk holding a whole small document
    still yields its records.
    """
    text = hide_sections(chunk_text(F.col("chunk"), encoding))
    text = F.regexp_replace(text, rf"</?{root}(\s[^>]*)?>", "")
    dump = ["dump"] if "dump" in chunks.columns else []
    found = chunks.select(
        *dump, "seq",
        F.arrays_zip(F.regexp_extract_all(text, F.lit(_RECORD), 1).alias("kind"),
                     F.regexp_extract_all(text, F.lit(_RECORD), 2).alias("attrs"),
                     F.regexp_extract_all(text, F.lit(_RECORD), 3).alias("body")).alias("recs"))
    # posexplode_outer: a plain posexplode makes the optimizer infer a filter on the
    # parsed array and push it towards the scan, parsing everything twice.
    return (found.select(*dump, "seq", F.posexplode_outer("recs").alias("pos", "r"))
            .where(F.col("r").isNotNull())
            .select(*dump, "seq", F.col("pos").cast("int").alias("pos"),
                    F.col("r.kind").alias("kind"), F.col("r.attrs").alias("attrs"),
                    F.col("r.body").alias("body")))


def _key(attrs: Column) -> Column:
    double = F.regexp_extract(attrs, _KEY_DOUBLE, 1)
    single = F.regexp_extract(attrs, _KEY_SINGLE, 1)
    return (F.when(attrs.rlike(_KEY_DOUBLE), decode_references(double))
            .when(attrs.rlike(_KEY_SINGLE), decode_references(single)))


def _all(body: Column, name: str) -> Column:
    return F.regexp_extract_all(body, F.lit(element_pattern(name)), 1)


def parse_records(chunks: DataFrame, root: str = "dblp", encoding: str = "ISO-8859-1", bad_years: bool = False) -> DataFrame:
    """Publication records of every kind, with decoded text fields.

    Columns: ``seq, pos, kind, pubkey, title, journal, booktitle, year, authors``.
    ``authors`` lists author texts in document order (editor texts for
    ``proceedings``); title, journal and booktitle are the last element of that
    name; ``year`` is the trimmed year text as INT when it is only digits.  Chunks
    with a ``dump`` column give records with one, in front.
    Missing elements are NULL; empty ones stay empty.  With ``bad_years`` a last column
    ``bad_year`` has the text of the last year element that is neither empty nor digits.

    All texts of a record are decoded by one ``transform`` over one array (the
    four scalar fields, then the names), which keeps the generated code small.
    """
    body = F.col("body")
    last = [F.try_element_at(_all(body, name), F.lit(-1)) for name in ("title", "journal", "booktitle", "year")]
    names = F.when(F.col("kind") == "proceedings", _all(body, "editor")).otherwise(_all(body, "author"))
    dump = ["dump"] if "dump" in chunks.columns else []
    wrong = F.filter(F.transform(_all(body, "year"), xml_text), lambda y: ~y.rlike("^[0-9]*$"))
    faults = [F.try_element_at(wrong, F.lit(-1)).alias("bad_year")] if bad_years else []
    decoded = (record_elements(chunks, root, encoding)
               .select(*faults, *dump, "seq", "pos", "kind", _key(F.col("attrs")).alias("pubkey"),
                       F.transform(F.concat(F.array(*last), names), xml_text).alias("texts")))
    year_text = F.col("texts")[3]
    return decoded.select(
        *dump, "seq", "pos", "kind", "pubkey",
        F.col("texts")[0].alias("title"),
        F.col("texts")[1].alias("journal"),
        F.col("texts")[2].alias("booktitle"),
        F.when(year_text.rlike(r"^[0-9]+$"), year_text.try_cast("int")).alias("year"),
        F.slice("texts", 5, F.greatest(F.size("texts") - 4, F.lit(0))).alias("authors"),
        *["bad_year" for _ in faults],
    )


def raw_author_texts(chunks: DataFrame, root: str = "dblp", encoding: str = "ISO-8859-1") -> DataFrame:
    """Every author element's content as written (not decoded, not trimmed): ``raw``."""
    elems = record_elements(chunks, root, encoding)
    return elems.select(F.explode(F.regexp_extract_all("body", F.lit(element_pattern("author")), 1))
                        .alias("raw")).select(show_sections(F.col("raw")).alias("raw"))
