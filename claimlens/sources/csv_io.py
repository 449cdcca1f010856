"""CSV readers and writers.

* ``write_csv`` writes UTF-8 CSV with a header and no row index.  Text is
  quoted as needed with doubled quotes, NULL is written as an empty field and
  the empty string as ``""``, and timestamps carry microseconds and a UTC
  offset, so reading back with ``read_csv`` and the table's schema restores
  every value.
* ``csv_scan`` reads a CSV with a header and settles column types from the
  text, treating the usual missing-value words as missing.
* ``csv_load`` reads an extract by position and converts each field by the
  typed load's rules (see ``claimlens.sources.feed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schema import MISSING_WORDS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Spaces around text are data ('Urban ' is not 'Urban'); the writer trims them by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder (UTF-8, header line, no index) that reads back losslessly."""
    (df.write.options(**_OPTIONS).option("nullValue", None).option("emptyValue", '""')
     .option("quoteAll", "false").csv(path))


# Stands in for a quoted empty field while reading, so it is not taken for NULL.
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv`` with the table's own schema.

    An unquoted empty field is NULL; a quoted empty field is the empty string.
    """
    raw = (spark.read.options(**_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
           .option("emptyValue", _EMPTY_MARK).schema(schema).csv(path))
    out = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        out.append(c.alias(f.name))
    return raw.select(*out)


def read_text_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Every field as text, header skipped; optionally renamed by position."""
    raw = (spark.read.options(**_OPTIONS).option("multiLine", "true")
           .option("inferSchema", "false").csv(path))
    return raw.toDF(*columns) if columns else raw


INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def missing_as_null(df: DataFrame) -> DataFrame:
    """Blank text and missing-value words (NA, N/A, nan, null, None) become NULL."""
    out = []
    for c in df.columns:
        t = F.trim(F.col(c))
        out.append(F.when((t == "") | t.isin(*MISSING_WORDS), F.lit(None)).otherwise(F.col(c)).alias(c))
    return df.select(*out)


def infer_types(df: DataFrame) -> dict[str, str]:
    """bigint, double or string per text column, from its present values (one aggregate)."""
    aggs = []
    for i, c in enumerate(df.columns):
        t = F.trim(F.col(c))
        aggs += [F.count(F.col(c)).alias(f"p{i}"),
                 F.count_if(t.rlike(INTEGER_TEXT)).alias(f"i{i}"),
                 F.count_if(t.rlike(DECIMAL_TEXT)).alias(f"d{i}")]
    row = df.agg(*aggs).first()
    kinds = {}
    for i, c in enumerate(df.columns):
        p = row[f"p{i}"]
        kinds[c] = ("string" if p == 0 else "bigint" if row[f"i{i}"] == p
                    else "double" if row[f"d{i}"] == p else "string")
    return kinds


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV with a header and settle each column's type from its text."""
    text = missing_as_null(read_text_csv(spark, path, columns))
    kinds = infer_types(text)
    return text.select(*[(F.trim(F.col(c)).try_cast(k) if k != "string" else F.col(c)).alias(c)
                         for c, k in kinds.items()])


def csv_load(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Bulk load by position: fields converted by the typed load's rules."""
    from claimlens.sources.feed import convert_field
    text = read_text_csv(spark, path, columns)
    return text.select(*[convert_field(c, F.col(c)).alias(c) for c in columns])
