"""CSV and JSON input and output of registry tables.

CSV follows the standard quoting: fields holding commas, quotes or line
breaks are enclosed in double quotes and a quote inside is doubled; NULL is
an empty field; spaces around values are kept.  Reading uses the table's own
schema by position and fails on the first row that does not fit
(``FAILFAST``).
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.sources.csv_records import read_records

# Timestamp text of exported registry CSV files (ISO instant, milliseconds, Z).
EXPORT_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Timestamp text with all six fraction digits.
FULL_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _csv_options(timestamp_format: str) -> dict:
    return {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
            "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": timestamp_format,
            "timestampFormat": timestamp_format, "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, timestamp_format: str = EXPORT_TIMESTAMP) -> None:
    """Write a table as header CSV files in its column order."""
    (df.write.mode("errorifexists").options(**_csv_options(timestamp_format))
     .option("quoteAll", "false").csv(path))


def _fields(schema: T.StructType, timestamp_format: str):
    """The record parsed into ``schema`` by position; a misfit record fails the job that reads it."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = _csv_options(timestamp_format) | {"mode": "FAILFAST"}
    options.pop("header")
    return F.from_csv("record", ddl, options)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   timestamp_format: str = EXPORT_TIMESTAMP) -> DataFrame:
    """Read header CSV files into ``schema`` by position, failing on a misfit row.  A large file is read by many tasks."""
    return parse_records(read_records(spark, path).where("not header"), schema, timestamp_format)


def parse_records(records: DataFrame, schema: T.StructType, timestamp_format: str = EXPORT_TIMESTAMP) -> DataFrame:
    """CSV records parsed into ``schema`` by position, failing on a misfit one."""
    return records.select(_fields(schema, timestamp_format).alias("_row")).select("_row.*")


# Types that a column of CSV text can take, first match first, and the form of their values.
_DAY, _TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
FORMS = {"integer": r"\A[+-]?[0-9]+\z", "decimal": r"\A[+-]?[0-9]+(\.[0-9]+)?\z", "date": rf"\A{_DAY}\z",
         "timestamp": rf"\A{_DAY}T{_TIME}(\.[0-9]+)?Z?\z"}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files as text columns named by their header; an empty field is NULL."""
    records = read_records(spark, path)
    header = records.where("header").select("record").first()
    if not header:
        return spark.createDataFrame([], "value string").drop("value")
    names = next(csv.reader([header[0]]))
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return records.where("not header").select(_fields(schema, EXPORT_TIMESTAMP).alias("_row")).select("_row.*")


def infer_types(table: DataFrame) -> DataFrame:
    """Per column of a table of text: column_name, inferred_type, filled_values, whole_digits, decimal_digits.

    The type is the first of FORMS that all values have, integers within 64 bits and
    days that exist; else text, also for a column without values.  One aggregate over
    all rows, merged from the tasks' partial counts.
    """
    counts = []
    for name in table.columns:
        value = F.col(f"`{name}`")
        value = F.when(value != "", value)
        day = F.substring(value, 1, 10).try_cast("date").isNotNull()
        fits = {"integer": value.rlike(FORMS["integer"]) & value.try_cast("long").isNotNull(), "decimal": value.rlike(FORMS["decimal"]),
                "date": value.rlike(FORMS["date"]) & day, "timestamp": value.rlike(FORMS["timestamp"]) & day}
        digits = F.regexp_replace(value, "^[+-]", "")
        counts.append(F.struct(F.lit(name).alias("column_name"), F.count(value).alias("filled"),
                               *(F.count_if(fit).alias(kind) for kind, fit in fits.items()),
                               F.max(F.length(F.substring_index(digits, ".", 1))).alias("whole_digits"),
                               F.max(F.length(digits) - F.length(F.substring_index(digits, ".", 1)) - 1).alias("decimal_digits")))
    kind = F.when(F.col("filled") == 0, "text")
    for name in FORMS:
        kind = kind.when(F.col(name) == F.col("filled"), name)
    return table.agg(F.array(*counts).alias("_columns")).select(F.inline("_columns")).select(
        "column_name", kind.otherwise("text").alias("inferred_type"), F.col("filled").alias("filled_values"), "whole_digits",
        F.greatest("decimal_digits", F.lit(0)).alias("decimal_digits"))


def as_inferred(table: DataFrame, types: DataFrame) -> DataFrame:
    """A table of text with its columns in the types that ``infer_types`` found; decimals of over 38 digits stay text."""
    columns = []
    for row in types.collect():
        value = F.col(f"`{row.column_name}`")
        value = F.when(value != "", value)
        if row.inferred_type == "integer":
            value = value.cast("long")
        elif row.inferred_type == "decimal" and row.whole_digits + row.decimal_digits <= 38:
            value = value.cast(f"decimal({row.whole_digits + row.decimal_digits}, {row.decimal_digits})")
        elif row.inferred_type == "date":
            value = value.cast("date")
        elif row.inferred_type == "timestamp":
            value = F.regexp_replace(value, "Z$", "").cast("timestamp_ntz")
        columns.append(value.alias(row.column_name))
    return table.select(*columns)


def blank_as_null(df: DataFrame) -> DataFrame:
    """Empty strings read as NULL, the CSV convention for a missing value."""
    return df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame: whether ``a`` and ``b`` hold the same rows as multisets.

    Each table is read and shuffled once: a row counts up in ``a`` and down in ``b``.
    """
    columns = a.columns
    a, b = blank_as_null(a), blank_as_null(b.select(*columns))
    both = a.withColumn("_more", F.lit(1)).union(b.withColumn("_more", F.lit(-1)))
    diff = both.groupBy(*columns).agg(F.sum("_more").alias("_more")).where("_more <> 0")
    return diff.agg((F.count(F.lit(1)) == 0).alias("same_rows"))


def to_json_lines(df: DataFrame, key: str, out_col: str = "json") -> DataFrame:
    """``key`` and the JSON text of each whole row, NULL fields kept."""
    opts = {"ignoreNullFields": "false", "timestampNTZFormat": FULL_TIMESTAMP, "dateFormat": "yyyy-MM-dd"}
    return df.select(F.col(key), F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts).alias(out_col))


def verify_load(spark: SparkSession, tables: dict, csv_paths: dict) -> DataFrame:
    """Per table: data records of its CSV files against rows of the loaded table.

    One row per table name with ``csv_rows``, ``loaded_rows`` and
    ``matches``; counts are aggregates read as scalar subqueries.
    """
    parts = []
    for name, path in csv_paths.items():
        csv_rows = read_records(spark, path).where("not header").select(F.count(F.lit(1)).cast("long")).scalar()
        loaded = tables[name].select(F.count(F.lit(1)).cast("long")).scalar()
        parts.append(spark.range(1).select(F.lit(name).alias("table_name"), csv_rows.alias("csv_rows"),
                                           loaded.alias("loaded_rows"), (csv_rows == loaded).alias("matches")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
