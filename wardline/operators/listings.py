"""Listings, searches and nested histories over the registry tables.

Each function takes the DataFrames it reads and returns a DataFrame.  Name
lookups join the fact table to the narrow (id, name) projection of a
dimension; Spark picks broadcast or sort-merge from runtime sizes, and AQE
splits a hot doctor or patient key on the fact side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import expressions as X
from wardline.operators.ranking import global_row_number


def _names(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.select(F.col(key), X.full_name("first_name", "last_name").alias(out))


def _with_person_names(facts: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Add ``patient_name`` and ``doctor_name``; an unknown or NULL reference gives a single space."""
    out = (facts
           .join(_names(patients, "patient_id", "patient_name"), "patient_id", "left")
           .join(_names(doctors, "doctor_id", "doctor_name"), "doctor_id", "left"))
    return (out.withColumn("patient_name", F.coalesce("patient_name", F.lit(" ")))
            .withColumn("doctor_name", F.coalesce("doctor_name", F.lit(" "))))


def _date_range(c, start, end):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def _any_contains(cols, term):
    cond = F.lit(False)
    for c in cols:
        cond = cond | X.contains(c, term)
    return cond


def list_patients(patients: DataFrame, name=None, phone=None, email=None) -> DataFrame:
    """Patients matching contains-filters on full name, phone and email, by id."""
    df = patients
    if name:
        df = df.filter(X.contains(X.full_name("first_name", "last_name"), name))
    if phone:
        df = df.filter(X.contains("phone", phone))
    if email:
        df = df.filter(X.contains("email", email))
    return df.orderBy("patient_id")


def list_departments(departments: DataFrame) -> DataFrame:
    """Departments by name (binary order), then id."""
    return departments.select("department_id", "department_name").orderBy(
        F.col("department_name").asc_nulls_last(), "department_id")


def patients_by_gender(patients: DataFrame, pattern: str) -> DataFrame:
    """Case-sensitive LIKE scan of gender (% and _ are wildcards)."""
    return patients.filter(F.col("gender").like(pattern))


def list_doctors(doctors: DataFrame, specializations: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per doctor and specialization row (NULL when it has none), with the department name."""
    specs = specializations.select(F.col("id").alias("_spec_id"), "doctor_id", "specialization")
    depts = departments.select("department_id", "department_name")
    cols = doctors.columns
    return (doctors.join(specs, "doctor_id", "left")
            .join(depts, "department_id", "left")
            .orderBy("doctor_id", F.col("_spec_id").asc_nulls_last())
            .select(*cols, "specialization", "department_name"))


def list_appointments(appointments: DataFrame, patients: DataFrame, doctors: DataFrame,
                      q=None, start_date=None, end_date=None) -> DataFrame:
    """Appointments in a date range with patient and doctor names, by date and time."""
    cols = appointments.columns
    facts = appointments.filter(_date_range(F.col("appointment_date"), start_date, end_date))
    df = _with_person_names(facts, patients, doctors)
    if q:
        df = df.filter(_any_contains([F.col("appointment_id").cast("string"), "patient_name",
                                      "doctor_name", "status", "reason_for_visit"], q))
    return (df.select(*cols, "patient_name", "doctor_name")
            .orderBy(F.col("appointment_date").asc_nulls_last(),
                     F.col("appointment_time").asc_nulls_last(), "appointment_id"))


def _visit_people(appointments: DataFrame) -> DataFrame:
    return appointments.select("appointment_id", "patient_id", "doctor_id")


def list_billing(billing: DataFrame, appointments: DataFrame, patients: DataFrame,
                 doctors: DataFrame, q=None, start_date=None, end_date=None) -> DataFrame:
    """Bills in a date range (bill_date cut to its date) with the names of their visit's people."""
    cols = [c for c in billing.columns if c != "patient_id"]
    facts = (billing.drop("patient_id")
             .filter(_date_range(F.to_date("bill_date"), start_date, end_date))
             .join(_visit_people(appointments), "appointment_id", "left"))
    df = _with_person_names(facts, patients, doctors)
    if q:
        df = df.filter(_any_contains([F.col("appointment_id").cast("string"), "patient_name",
                                      "doctor_name", "payment_status", "payment_method"], q))
    return df.select(*cols, "patient_name", "doctor_name").orderBy("bill_id")


def list_prescriptions(prescriptions: DataFrame, appointments: DataFrame, patients: DataFrame,
                       doctors: DataFrame, q=None, start_date=None, end_date=None) -> DataFrame:
    """Prescriptions matching a free-text term over ids, medication, dosage and names."""
    cols = [c for c in prescriptions.columns if c not in ("patient_id", "doctor_id")]
    facts = (prescriptions.drop("patient_id", "doctor_id")
             .filter(_date_range(F.col("issued_date"), start_date, end_date))
             .join(_visit_people(appointments), "appointment_id", "left"))
    df = _with_person_names(facts, patients, doctors)
    if q:
        df = df.filter(_any_contains([F.col("appointment_id").cast("string"), "medication_name",
                                      "dosage", "patient_name", "doctor_name"], q))
    return df.select(*cols, "patient_name", "doctor_name").orderBy("prescription_id")


def _not_cancelled(status="status"):
    return F.lower(F.col(status)) != "cancelled"


def search_patients(patients: DataFrame, appointments: DataFrame, now: dt.datetime,
                    name=None, phone=None, email=None, limit: int | None = 12) -> DataFrame:
    """Patients by name/phone/email with their next upcoming non-cancelled visit.

    With no filter at all the result is empty.  The next visit is the
    earliest by date then time at or after ``now``; it is found with one
    aggregate per patient over upcoming visits, joined to the matches.
    """
    if not (name or phone or email):
        return patients.limit(0).select(
            "patient_id", "first_name", "last_name", "phone", "email",
            F.lit(None).cast("date").alias("next_appointment_date"),
            F.lit(None).cast("string").alias("next_appointment_time"))
    found = list_patients(patients, name, phone, email).select(
        "patient_id", "first_name", "last_name", "phone", "email")
    secs = X.time_seconds("appointment_time")
    upcoming = (appointments
                .filter(_not_cancelled() & F.col("patient_id").isNotNull()
                        & F.col("appointment_date").isNotNull() & F.col("appointment_time").isNotNull()
                        & ~X.slot_at_or_before("appointment_date", secs, now - dt.timedelta(seconds=1)))
                .groupBy("patient_id")
                .agg(F.min(F.struct("appointment_date", "appointment_time")).alias("_next")))
    out = (found.join(upcoming, "patient_id", "left")
           .select("patient_id", "first_name", "last_name", "phone", "email",
                   F.col("_next.appointment_date").alias("next_appointment_date"),
                   F.col("_next.appointment_time").alias("next_appointment_time"))
           .orderBy(F.col("first_name").asc_nulls_last(), F.col("last_name").asc_nulls_last(),
                    "patient_id"))
    return out.limit(limit) if limit else out


def search_doctors(doctors: DataFrame, specializations: DataFrame, departments: DataFrame,
                   appointments: DataFrame, name=None, department_id=None, date=None,
                   time=None, limit: int | None = 12) -> DataFrame:
    """Doctors with an availability flag at a date and time.

    Busy means a non-cancelled visit that day under 1800 s from the time;
    each conflicting visit gives its own row (per specialization row).
    Without both date and time every doctor is available.
    """
    docs = doctors
    if name:
        docs = docs.filter(X.contains(X.full_name("first_name", "last_name"), name))
    if department_id is not None:
        docs = docs.filter(F.col("department_id") == F.lit(department_id))
    specs = specializations.select(F.col("id").alias("_spec_id"), "doctor_id", "specialization")
    base = (docs.select("doctor_id", "first_name", "last_name", "department_id")
            .join(specs, "doctor_id", "left")
            .join(departments.select("department_id", "department_name"), "department_id", "left"))
    if date is not None and time is not None:
        probe = X.time_seconds(F.lit(time))
        busy = (appointments
                .filter((F.col("appointment_date") == F.lit(date)) & _not_cancelled()
                        & (F.abs(X.time_seconds("appointment_time") - probe) < X.SLOT_GAP_SECONDS))
                .select("doctor_id", F.col("appointment_id").alias("_busy_visit")))
        base = base.join(busy, "doctor_id", "left")
        avail = F.col("_busy_visit").isNull()
    else:
        avail = F.lit(True)
    out = (base.select("doctor_id", "first_name", "last_name", "department_id", "department_name",
                       "specialization", avail.alias("is_available"))
           .orderBy(F.col("first_name").asc_nulls_last(), F.col("last_name").asc_nulls_last(),
                    "doctor_id"))
    return out.limit(limit) if limit else out


def linked_appointments(appointments: DataFrame, patients: DataFrame, doctors: DataFrame,
                        limit: int | None = None) -> DataFrame:
    """Ids of appointments whose patient and doctor both exist, ascending."""
    out = (appointments.select("appointment_id", "patient_id", "doctor_id")
           .join(patients.select("patient_id"), "patient_id", "left_semi")
           .join(doctors.select("doctor_id"), "doctor_id", "left_semi")
           .select("appointment_id").orderBy("appointment_id"))
    return out.limit(limit) if limit else out


def patient_history(patients: DataFrame, appointments: DataFrame, doctors: DataFrame,
                    patient_ids: DataFrame | None = None) -> DataFrame:
    """Each patient with the ordered list of its visits and the doctor's name.

    Visits are grouped per patient (the list is the output); the array is
    sorted by appointment_id.  A patient without visits gets ``[]``.
    """
    pats = patients
    visits = appointments.filter(F.col("patient_id").isNotNull())
    if patient_ids is not None:
        ids = patient_ids.select("patient_id").distinct()
        pats = pats.join(ids, "patient_id", "left_semi")
        visits = visits.join(ids, "patient_id", "left_semi")
    visits = (visits.select("appointment_id", "patient_id", "doctor_id", "appointment_date",
                            "appointment_time", "status")
              .join(_names(doctors, "doctor_id", "doctor_name"), "doctor_id", "left"))
    item = F.struct(
        F.col("appointment_id"), F.coalesce("doctor_name", F.lit(" ")).alias("doctor_name"),
        F.col("appointment_date"), F.col("appointment_time"), F.col("status"))
    lists = visits.groupBy("patient_id").agg(F.sort_array(F.collect_list(item)).alias("appointments"))
    return _attach_lists(pats, lists, item)


def patient_history_doc(patients: DataFrame, appointments: DataFrame,
                        patient_ids: DataFrame | None = None) -> DataFrame:
    """Each patient with the whole rows of its appointments, no doctor lookup."""
    pats = patients
    visits = appointments.filter(F.col("patient_id").isNotNull())
    if patient_ids is not None:
        ids = patient_ids.select("patient_id").distinct()
        pats = pats.join(ids, "patient_id", "left_semi")
        visits = visits.join(ids, "patient_id", "left_semi")
    item = F.struct(*[F.col(c) for c in appointments.columns])
    lists = visits.groupBy(F.col("patient_id").alias("_pid")).agg(
        F.sort_array(F.collect_list(item)).alias("appointments")).withColumnRenamed("_pid", "patient_id")
    return _attach_lists(pats, lists, item)


def _attach_lists(patients: DataFrame, lists: DataFrame, item) -> DataFrame:
    cols = patients.columns
    empty = F.array().cast(lists.schema["appointments"].dataType)
    return (patients.join(lists, "patient_id", "left")
            .select(*cols, F.coalesce("appointments", empty).alias("appointments")))


def route_term(term) -> F.Column:
    """Which column a search-box term searches: email, phone or name."""
    term = X.col(term)
    return (F.when(term.contains("@"), F.lit("email"))
            .when(term.rlike(r"^[+0-9\s()-]+$"), F.lit("phone"))
            .otherwise(F.lit("name")))


def _grams(value, k: int):
    """Distinct substrings of length ``k`` of a string (empty when shorter); k = 0 gives ``[""]``."""
    if k == 0:
        return F.array(F.lit(""))
    n = F.length(value) - (k - 1)
    return F.when(n >= 1, F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                                       lambda i: F.substring(value, i, k)))) \
        .otherwise(F.array().cast("array<string>"))


GRAM_SIZE = 3
# Most short terms that are sent to every task to leave out grams nobody asks for.
BROADCAST_GRAMS = 100_000


def search_index(patients: DataFrame, sizes=range(GRAM_SIZE + 1)) -> tuple[DataFrame, DataFrame]:
    """Lower-cased searchable values per patient and route, and their gram postings.

    Every value is indexed under its substrings of each length in ``sizes``
    (0 to ``GRAM_SIZE``; a value repeating a substring posts it again); a
    term is then looked up under one gram it must contain.
    """
    routes = F.explode(F.array(
        F.struct(F.lit("email").alias("route"), F.lower("email").alias("value")),
        F.struct(F.lit("phone").alias("route"), F.lower("phone").alias("value")),
        F.struct(F.lit("name").alias("route"),
                 F.lower(X.full_name("first_name", "last_name")).alias("value"))))
    values = (patients.select("patient_id", "first_name", "last_name", routes.alias("_r"))
              .select("patient_id", "first_name", "last_name", "_r.route", "_r.value")
              .filter(F.col("value").isNotNull()))
    parts = []
    for k in sorted(sizes):
        if k == 0:
            parts.append(values.select("patient_id", "route", F.lit("").alias("gram")))
            continue
        starts = F.explode(F.sequence(F.lit(1), F.length("value") - (k - 1)))
        parts.append(values.filter(F.length("value") >= k)
                     .select("patient_id", "route", "value", starts.alias("_at"))
                     .select("patient_id", "route", F.substring("value", F.col("_at"), F.lit(k)).alias("gram")))
    postings = parts[0]
    for part in parts[1:]:
        postings = postings.unionByName(part)
    return values, postings


def _value_grams(values: DataFrame, length: int, name: str) -> DataFrame:
    """Each value with its substrings of one length in column ``name``, each once, where it first stands."""
    starts = F.explode(F.sequence(F.lit(1), F.length("value") - (length - 1)))
    return (values.where(F.length("value") >= length).withColumn("_at", starts)
            .withColumn(name, F.substring("value", F.col("_at"), F.lit(length)))
            .where(F.position(name, "value") == F.col("_at")))


def match_search_terms(terms: DataFrame, patients: DataFrame, per_term: int = 12) -> DataFrame:
    """Up to ``per_term`` matching patients per search term, in name order.

    ``terms`` has ``request_seq`` and ``term``.  Terms are trimmed; blank
    terms give nothing.  Each term is routed to email, phone or full name and
    tested with a case-insensitive contains (% and _ are wildcards, a
    backslash escapes).

    A substring test has no equality key, so the patients are indexed by
    the short substrings (grams) of their values.  Every match must contain
    each gram of the term's longest literal piece; the term looks up only
    its rarest gram (fewest postings), and the candidates are confirmed
    with the full test where the patients are read, so no candidates are
    shuffled.  Work grows with candidates, not with terms times patients.
    Each distinct term is solved once, its top-k by a window with a group
    limit, and then handed to every request that asks for it.

    A term of one or two characters is a gram itself, one that most patients may
    have.  Every task keeps its own first ``per_term`` patients of each such gram, so
    what is shuffled does not grow with the number of matches.
    """
    unescaped = F.regexp_replace(F.col("term"), r"\\(.)", "$1")
    wild = F.col("term").rlike(r"(^|[^\\])(\\\\)*[%_]")
    asked = (terms.select("request_seq", F.trim(F.col("term")).alias("term"))
             .filter(F.col("term").isNotNull() & (F.col("term") != "")))
    t = (asked.select("term").distinct()
         .select("term", route_term("term").alias("route"), wild.alias("_wild"),
                 F.lower(unescaped).alias("_needle"),
                 F.concat(F.lit("%"), X.escaped_pattern(F.col("term")), F.lit("%")).alias("_pattern")))
    pieces = F.split(F.lower(F.col("term")), r"[%_\\\\]")
    longest = F.aggregate(pieces, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))
    t = t.withColumn("_piece", F.when(F.col("_wild"), longest).otherwise(F.col("_needle")))
    is_gram = ~F.col("_wild") & (F.length("_needle") < GRAM_SIZE)
    short, t = t.where(is_gram), t.where(~is_gram)
    order = [F.col("first_name").asc_nulls_last(), F.col("last_name").asc_nulls_last(), F.col("patient_id")]
    k = F.least(F.length("_piece"), F.lit(GRAM_SIZE))
    term_grams = F.flatten(F.array(*[F.when(k == n, _grams(F.col("_piece"), n))
                                     .otherwise(F.array().cast("array<string>")) for n in range(GRAM_SIZE + 1)]))
    # The gram lengths the terms need: at most GRAM_SIZE + 1 distinct values.
    sizes = {r["k"]: r["count"] for r in t.groupBy(k.alias("k")).count().collect()} or {GRAM_SIZE: 0}
    to_all_tasks = F.broadcast if sum(sizes.values()) <= BROADCAST_GRAMS else lambda df: df
    values, postings = search_index(patients, sizes)
    wanted = t.select("term", "route", F.explode(term_grams).alias("gram"))
    counts = (postings.join(to_all_tasks(wanted.select("route", "gram").distinct()), ["route", "gram"], "left_semi")
              .groupBy("route", "gram").agg(F.count(F.lit(1)).alias("_postings")))
    probes = (wanted.join(counts, ["route", "gram"], "left")
              .groupBy("term", "route")
              .agg(F.min_by("gram", F.coalesce(F.col("_postings"), F.lit(0))).alias("gram"))
              .join(t, ["term", "route"]))
    test = F.when(F.col("_wild"), F.ilike(F.col("value"), F.col("_pattern"))).otherwise(
        F.contains(F.col("value"), F.col("_needle")))
    matched = reduce(DataFrame.unionByName, [
        _value_grams(values, size, "gram").join(to_all_tasks(probes), ["route", "gram"])
        .filter(F.coalesce(test, F.lit(False))).select("term", "patient_id", "first_name", "last_name")
        for size in sizes])
    best = matched.withColumn("rank", F.row_number().over(Window.partitionBy("term").orderBy(*order))).filter(
        F.col("rank") <= per_term).select("term", "patient_id", "rank")
    for length, asked_grams in short.groupBy(F.length("_needle")).count().collect():
        grams = _value_grams(values, length, "_needle")
        if asked_grams <= BROADCAST_GRAMS:
            grams = grams.join(F.broadcast(short.select("route", "_needle").distinct()), ["route", "_needle"], "left_semi")
        firsts = (grams.withColumn("rank", F.row_number().over(Window.partitionBy("route", "_needle").orderBy(*order)))
                  .filter(F.col("rank") <= per_term))
        best = best.unionByName(firsts.join(short, ["route", "_needle"]).select("term", "patient_id", "rank"))
    return asked.join(best, "term").select(
        "request_seq", "term", "patient_id", "rank")


def clamp_limit(limit, default: int = 20) -> int:
    """0 or a non-number means ``default``; otherwise clamp to 1..50."""
    try:
        value = int(limit)
    except (TypeError, ValueError):
        return default
    if value == 0:
        return default
    return max(1, min(50, value))


def paginate(listing: DataFrame, sort_key: str, order: list, limit=None,
             default_limit: int = 20) -> DataFrame:
    """Every row's page and position under the limit rule, with total counts.

    ``sort_key`` is a numeric column that never decreases along ``order``.
    Positions come from a range-partitioned global numbering, not a
    single-task window.
    """
    size = clamp_limit(limit, default_limit)
    numbered = global_row_number(listing, sort_key, order, "_r")
    total = listing.select(F.count(F.lit(1))).scalar()
    return numbered.select(
        "*",
        F.ceil(F.col("_r") / F.lit(size)).cast("long").alias("page"),
        (((F.col("_r") - 1) % size) + 1).cast("int").alias("position"),
        total.alias("total"),
        F.greatest(F.lit(1), F.ceil(total / F.lit(size))).cast("long").alias("total_pages"),
    ).drop("_r")


def page_of(listing: DataFrame, order: list, page=1, limit=None, default_limit: int = 20) -> DataFrame:
    """One page of an ordered listing: ``orderBy().offset().limit()``."""
    size = clamp_limit(limit, default_limit)
    try:
        page = max(1, int(page))
    except (TypeError, ValueError):
        page = 1
    return listing.orderBy(*order).offset((page - 1) * size).limit(size)
