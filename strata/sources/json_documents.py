"""Documents from JSON files, one a line, with declared types.

Spark's own reader goes on behind a document's end, takes numbers for texts and times,
and keeps the readable half of a broken document.  Here each line is either a whole
document of the declared types, or set aside unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BROKEN = "_broken"
_AS_TEXT = T.StringType, T.TimestampType, T.DateType


def _one_document(line: Column, schema: T.StructType) -> Column:
    """The line is one JSON value, and texts and times are written as texts, numbers as numbers."""
    whole = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))  # whatever follows a document breaks the list
    sound = whole.isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull()
    for field in schema:
        if isinstance(field.dataType, (*_AS_TEXT, T.DoubleType)):
            written = F.coalesce(F.schema_of_variant(F.try_variant_get(whole, f"$[0].{field.name}", "variant")), F.lit("VOID"))
            sound &= (written != "STRING") if isinstance(field.dataType, T.DoubleType) else written.isin("STRING", "VOID")
    return sound


def read_json_documents(spark: SparkSession, path: str | list[str], schema: T.StructType, malformed: str = "malformed") -> DataFrame:
    """One row per line: the columns of ``schema``, NULL where absent, and ``malformed``.

    A line that isn't one complete JSON object, repeats a field, or has a value of
    another type is ``malformed`` as it stands, and its other columns are NULL.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN, "allowSingleQuotes": "false"}
    line = F.col("value")
    parsed = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.from_json(line, T.StructType([*schema, T.StructField(_BROKEN, T.StringType())]), options).alias("doc"))
    sound = F.col("doc").isNotNull() & F.col(f"doc.{_BROKEN}").isNull() & _one_document(line, schema)
    judged = parsed.withColumn("sound", sound)
    return judged.select(*[F.when(F.col("sound"), F.col("doc")[name]).alias(name) for name in schema.names],
                         F.when(~F.col("sound"), line).alias(malformed))
