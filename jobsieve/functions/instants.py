"""Date and time expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_FULL_TIMESTAMP = rf"\A{_DATE}T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
# Extended and basic ISO-8601. Groups: year, month, day, hour, minute, second, fraction, offset.
_ISO_8601 = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?)?\z"
)


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text as a timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would parse text without an offset in the session time zone and accept "2026" or "10:00".
    """
    normalized = F.regexp_replace(text, _ISO_8601, "$1-$2-$3T$4:$5:$6.$7UTC$8")
    zero_filled = F.regexp_replace(normalized, "(?<=[T:.])(?=[:.U])", "00")
    return (
        F.when(text.rlike(_FULL_TIMESTAMP), text)
        .when(text.rlike(_ISO_8601), zero_filled)
        .try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date. Return null for any other input."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text).try_cast("date")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 text in UTC, with microsecond precision."""
    utc_timestamp = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return F.concat(
        F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("+00:00")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)
