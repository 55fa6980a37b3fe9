"""Typed CSV sources for raw customer exports.

Files are read against the declared eleven-column schema, never an inferred
one.  Spark's CSV parser splits the fields as text, and one set of guarded
conversions types them for every reader: an empty or unparsable field becomes NULL (``zz`` as an
id, ``s/n`` as a house number, ``1,5`` as an amount, ``05/01/2024`` or
``2024-02-30`` as a date), dates are taken as ``yyyy-M-d`` optionally followed
by a space and a time of day, short rows are padded with NULLs, extra fields are dropped,
and no row is ever dropped.

Two entry points share that parser:

* :func:`read_csv_typed` reads CSV files (``spark.read.csv``);
* :func:`parse_csv_lines` parses a table of raw lines (one row per line,
  e.g. files landed line by line into a table) with ``from_csv``, a pure
  projection that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate.schema import CUSTOMER_SCHEMA

# Parser options: comma-separated, double quotes around fields holding
# commas, text kept as written (no trimming), empty field = missing.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


# What a field must look like before it is converted.
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# yyyy-M-d, then nothing or a space and a real time of day.
DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"


def typed_field(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``; NULL unless it is written in the declared form."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(DATE), F.regexp_extract(text, "^[0-9-]+", 0).try_cast(kind))
    pattern = INTEGER if isinstance(kind, T.IntegralType) else DECIMAL
    return F.when(text.rlike(pattern), text.try_cast(kind))


def typed_fields(rows: DataFrame, schema: T.StructType = CUSTOMER_SCHEMA) -> DataFrame:
    """Rows of text fields converted to the declared types."""
    return rows.select(*(typed_field(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields))


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType = CUSTOMER_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read headed CSV files under ``path`` with a declared schema."""
    reader = spark.read.options(**{**CSV_OPTIONS, "header": "true", **(options or {})})
    return typed_fields(reader.schema(as_text(schema)).csv(path), schema)


def parse_csv_line(line: str | Column, schema: T.StructType = CUSTOMER_SCHEMA) -> Column:
    """A struct of the fields of one CSV line, as text."""
    column = F.col(line) if isinstance(line, str) else line
    return F.from_csv(column, as_text(schema).simpleString(), CSV_OPTIONS)


def parse_csv_lines(
    lines: DataFrame,
    line: str = "linha",
    line_number: str | None = "num_linha",
    schema: T.StructType = CUSTOMER_SCHEMA,
) -> DataFrame:
    """Typed rows of a table of CSV lines; line 1 of every file is its header."""
    data = lines.where(F.col(line_number) > 1) if line_number else lines
    return typed_fields(data.select(parse_csv_line(line, schema).alias("__r")).select("__r.*"), schema)


def field_count(line: str | Column) -> Column:
    """Number of fields of a CSV line: commas outside double-quoted sections, plus one.

    Quoted sections (escaped quotes ``""`` pair up on their own) are removed
    first, so commas inside quoted values do not count.  Linear in the line.
    """
    column = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(column, '"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def csv_reject_report(
    lines: DataFrame,
    schema: T.StructType = CUSTOMER_SCHEMA,
    line: str = "linha",
    file: str = "arquivo",
    line_number: str = "num_linha",
) -> DataFrame:
    """Data lines whose field count is wrong or holding a field that fails its type.

    A typed field fails when it is non-empty yet converts to NULL as in the load, so the report and the load never disagree.  String
    fields never fail; fields beyond the declared ones are not checked.
    """
    width = len(schema.fields)
    typed = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    data = lines.where(F.col(line_number) > 1)
    parsed = data.select(
        file,
        line_number,
        line,
        field_count(line).alias("num_campos"),
        parse_csv_line(line, schema).alias("__raw"),
    )
    # The parse gives NULL for an empty or missing field, and "" for a quoted empty one.
    text = lambda f: F.col(f"__raw.{f.name}")
    fails = lambda f: (F.coalesce(text(f), F.lit("")) != "") & typed_field(text(f), f.dataType).isNull()
    failed = F.array(*[F.when(fails(f), F.lit(f.name)) for f in typed])
    report = parsed.select(
        file,
        line_number,
        line,
        "num_campos",
        F.filter(failed, lambda x: x.isNotNull()).alias("campos_invalidos"),
    )
    return report.where((F.col("num_campos") != width) | (F.size("campos_invalidos") > 0))
