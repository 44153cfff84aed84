"""Patient CSV files given as raw lines: parsing, type checks and upsert.

``import_lines`` holds one row per physical line (file_name, line_no,
line); line 1 of each file is its header.  Lines are split JVM-side with a
quote-aware pattern (a comma outside double quotes ends a field) and
unquoted (``""`` inside quotes is a quote).  Each file's header is joined to
its lines by file name, so fields are read by header name whatever the
column order; ``phone_number`` stands for ``phone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline import schemas

# A field with the comma before it: quoted, with "" for a quote inside, or free of commas.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

PATIENT_COLUMNS = [f.name for f in schemas.PATIENTS.fields]


def _unquote(f: Column) -> Column:
    return F.when(f.rlike(r'(?s)^".*"$'),
                  F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"')).otherwise(f)


def split_fields(line) -> Column:
    """CSV fields of a line, unquoted; an empty field is the empty string."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), _unquote)


def _headers(lines: DataFrame) -> DataFrame:
    header = F.transform(split_fields(F.col("line")), lambda h: F.when(h == "phone_number", F.lit("phone"))
                         .otherwise(F.lower(F.trim(h))))
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name", header.alias("_header")))


def parse_lines(import_lines: DataFrame) -> DataFrame:
    """Data lines with ``_fields`` (array) and ``_header`` (array); repeated rows removed."""
    lines = import_lines.dropDuplicates(["file_name", "line_no"])
    data = lines.filter(F.col("line_no") > 1)
    return (data.join(_headers(lines), "file_name", "left")
            .withColumn("_fields", F.when(F.col("line") != "", split_fields(F.col("line")))))


def field(name: str) -> Column:
    """The raw text of column ``name`` in a parsed line (NULL when the header lacks it)."""
    pos = F.array_position(F.col("_header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int")))


def _shape_ok() -> Column:
    return F.col("_fields").isNotNull() & F.col("_header").isNotNull() & (
        F.size("_fields") == F.size("_header"))


_INT = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"


def as_date(raw: Column) -> Column:
    return F.when(raw.rlike(_DATE), raw.try_cast("date"))


def as_instant_wall_time(raw: Column) -> Column:
    """An ISO instant ending in Z read as its wall-clock time (timestamp_ntz)."""
    return F.when(raw.rlike(_INSTANT), F.regexp_replace(raw, "Z$", "").try_cast("timestamp_ntz"))


def as_id(raw: Column) -> Column:
    return F.when(raw.rlike(_INT), raw.try_cast("long"))


def check_column_types(import_lines: DataFrame) -> DataFrame:
    """Raw values that do not fit the patient column types.

    One row per violation: (file_name, line_no, column_name, rule).  A line
    that is empty or has another field count than its header gives a single
    ``field_count`` row; otherwise a field is ``too_long`` beyond its column
    length, or ``unparsable`` for a non-integer id, an invalid date or a
    created_at that is not an ISO instant.  Empty fields never violate.
    """
    parsed = parse_lines(import_lines)
    shape = parsed.filter(~_shape_ok()).select(
        "file_name", "line_no", F.lit(None).cast("string").alias("column_name"),
        F.lit("field_count").alias("rule"))
    checks = []
    for col, limit in schemas.TEXT_LIMITS["patients"].items():
        checks.append((col, "too_long", F.length(field(col)) > limit))
    checks.append(("patient_id", "unparsable", as_id(field("patient_id")).isNull()))
    checks.append(("date_of_birth", "unparsable", as_date(field("date_of_birth")).isNull()))
    checks.append(("created_at", "unparsable", as_instant_wall_time(field("created_at")).isNull()))
    fired = F.array_compact(F.array(*[
        F.when((field(c) != "") & F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
        for c, rule, cond in checks]))
    values = (parsed.filter(_shape_ok())
              .select("file_name", "line_no", F.explode(fired).alias("_v"))
              .select("file_name", "line_no", "_v.column_name", "_v.rule"))
    return shape.unionByName(values)


def typed_patient_lines(import_lines: DataFrame) -> DataFrame:
    """Every data line with its typed patient values and a ``reason`` (NULL when good).

    A line is bad when it is empty, has another field count than its header,
    a patient_id that is not an integer, or a non-empty birth date that is
    not a valid ``yyyy-MM-dd`` date.
    """
    parsed = parse_lines(import_lines)

    def text(c):
        v = field(c)
        return F.when(v != "", v)

    pid = as_id(text("patient_id"))
    dob_raw = text("date_of_birth")
    dob = as_date(dob_raw)
    reason = (F.when(~_shape_ok(), F.lit("field_count"))
              .when(pid.isNull(), F.lit("bad_patient_id"))
              .when(dob_raw.isNotNull() & dob.isNull(), F.lit("bad_date_of_birth")))
    typed = [pid.alias("patient_id")]
    for c in PATIENT_COLUMNS[1:]:
        if c == "date_of_birth":
            typed.append(dob.alias(c))
        elif c == "created_at":
            typed.append(as_instant_wall_time(text(c)).alias(c))
        else:
            typed.append(text(c).alias(c))
    return parsed.select("file_name", "line_no", *typed, reason.alias("reason"))


def upsert_by_key(target: DataFrame, incoming: DataFrame, key: str, order: list) -> DataFrame:
    """Replace target rows whose key appears in ``incoming`` and add the rest.

    Among incoming rows of one key the last by ``order`` wins, found with an
    aggregate (``max_by``), so a hot key is reduced map-side.
    """
    cols = target.columns
    row = F.struct(*[F.col(c) for c in cols])
    last = (incoming.groupBy(key).agg(F.max_by(row, F.struct(*order)).alias("_row"))
            .select(*[F.col("_row." + c).alias(c) for c in cols]))
    return target.join(last.select(key), key, "left_anti").unionByName(last)


def csv_import_upsert(patients: DataFrame, import_lines: DataFrame):
    """Upsert patient CSV lines into patients: ``(new_patients, quarantine, per_file_counts)``."""
    typed = typed_patient_lines(import_lines)
    good = typed.filter(F.col("reason").isNull())
    quarantine = typed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    new_patients = upsert_by_key(patients, good.drop("reason"), "patient_id",
                                 [F.col("file_name"), F.col("line_no")])
    counts = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("lines_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_rejected"))
    return new_patients, quarantine, counts
