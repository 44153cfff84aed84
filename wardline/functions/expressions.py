"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Times of day are ``HH:mm:ss`` text and are compared as whole
seconds since midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opening hours [09:00:00, 17:00:00) and the minimum gap between two visits
# of one doctor on one day, all in seconds.
OPEN_SECONDS = 9 * 3600
CLOSE_SECONDS = 17 * 3600
SLOT_GAP_SECONDS = 1800

# Visit statuses accepted by the relational schema, compared lower-cased.
VISIT_STATUSES = ("scheduled", "completed", "cancelled")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First name, one space, last name; a NULL part reads as empty."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def time_seconds(t) -> Column:
    """Seconds since midnight of ``HH:mm:ss`` (or ``HH:mm``) text; NULL stays NULL."""
    t = col(t)
    h = F.substring(t, 1, 2).try_cast("int")
    m = F.substring(t, 4, 2).try_cast("int")
    s = F.coalesce(F.substring(t, 7, 2).try_cast("int"), F.lit(0))
    return h * 3600 + m * 60 + s


def hh_mm(t) -> Column:
    """``HH:mm`` of a time of day."""
    return F.substring(col(t), 1, 5)


def slot_at_or_before(date, secs, now: dt.datetime) -> Column:
    """Whether the slot date + time lies at or before ``now`` (wall clock).

    NULL when the date or the time is NULL: the rule does not fire then.
    """
    now_date = F.lit(now.date())
    now_secs = now.hour * 3600 + now.minute * 60 + now.second
    date, secs = col(date), col(secs)
    return F.when(date.isNotNull() & secs.isNotNull(),
                  (date < now_date) | ((date == now_date) & (secs <= F.lit(now_secs))))


def wall_clock(t: dt.datetime) -> Column:
    """A local wall-clock time as a timestamp_ntz literal, whatever the session time zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def slot_epoch_micros(date, secs) -> Column:
    """The slot as microseconds since the epoch, reading it as a UTC wall-clock time."""
    return (F.unix_date(col(date)).cast("long") * 86400 + col(secs)) * 1_000_000


def outside_hours(secs) -> Column:
    secs = col(secs)
    return (secs < OPEN_SECONDS) | (secs >= CLOSE_SECONDS)


def normalised_status(s) -> Column:
    """NULL or blank becomes ``scheduled``; any other text is lower-cased, not trimmed."""
    s = col(s)
    return F.when(s.isNull() | (F.trim(s) == ""), F.lit("scheduled")).otherwise(F.lower(s))


def like_term(term: str) -> str:
    """A contains pattern for a fixed term; % and _ in the term stay wildcards."""
    return "%" + _clean_escapes_py(term) + "%"


def contains(c, term: str) -> Column:
    """Case-insensitive contains test of a fixed term (NULL never matches)."""
    return F.coalesce(col(c).ilike(like_term(term)), F.lit(False))


def escaped_pattern(term) -> Column:
    """A term as LIKE pattern text: % and _ stay wildcards, a backslash makes
    the next character literal, a trailing lone backslash is literal."""
    t = F.regexp_replace(col(term), r"(\\[\\%_])|\\(.)", "$1$2")
    return F.regexp_replace(t, r"(?<!\\)((\\\\)*)\\$", "$1\\\\\\\\")


def contains_col(c, term) -> Column:
    """Case-insensitive contains test of a per-row term column.

    % and _ are wildcards; a backslash makes the next character match
    itself.  NULL values never match.
    """
    pattern = F.concat(F.lit("%"), escaped_pattern(term), F.lit("%"))
    return F.coalesce(F.ilike(col(c), pattern), F.lit(False))


def _clean_escapes_py(term: str) -> str:
    out, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "\\%_" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def identity_key(first, last, phone, dob) -> Column:
    """Normalised patient identity: trimmed lower-case names, trimmed phone
    (NULL equal to empty) and birth date.  NULL when a name is NULL, so such
    a patient matches nobody."""
    first, last = col(first), col(last)
    key = F.struct(
        F.lower(F.trim(first)).alias("first"),
        F.lower(F.trim(last)).alias("last"),
        F.coalesce(F.trim(col(phone)), F.lit("")).alias("phone"),
        col(dob).alias("dob"),
    )
    return F.when(first.isNotNull() & last.isNotNull(), key)
