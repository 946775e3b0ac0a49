"""Date parsing for employment records, and comparisons against a reference time."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with an optional HH:mm:ss. Spark's own cast also accepts padding and trailing text.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def resolve_utc_now(now: datetime | None = None) -> datetime:
    """Return `now` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if now is None:
        return datetime.now(UTC)
    return now.replace(tzinfo=UTC) if now.tzinfo is None else now.astimezone(UTC)


def parse_date(text: Column | str) -> Column:
    """Parse a date or datetime string as a date, returning null if it is invalid."""
    return F.when(
        F.rlike(text, F.lit(_DATE_PATTERN)), F.substring(text, 1, 10).try_cast("date")
    )


def is_invalid_date(text: Column | str) -> Column:
    """Return whether a date string is non-null but cannot be parsed."""
    return F.isnotnull(text) & parse_date(text).isNull()


def has_ended(end_day_col: str, today: date) -> Column:
    """Return whether a job ended before `today`. A null end date means it is still current."""
    return F.coalesce(F.col(end_day_col) < F.lit(today), F.lit(False))


def minutes_since(timestamp: Column, now: datetime) -> Column:
    """Return minutes from `timestamp` to `now`, truncated toward zero, in any session time zone."""
    elapsed_micros = F.unix_micros(F.lit(resolve_utc_now(now))) - F.unix_micros(
        timestamp
    )
    return F.call_function("div", elapsed_micros, F.lit(60_000_000))
