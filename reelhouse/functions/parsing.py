"""Parsing of feed text: timestamps, dates, landed file paths, titles, URLs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a mandatory zone: "Z" or an offset such as "+05:30", "+0530" or "+05".
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$"
# A plain calendar date, yyyy-MM-dd.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

# Channel of a media, decided by the first rule whose word the title
# contains, ignoring case; titles matching no rule are "Unknown".
CHANNEL_RULES: tuple[tuple[str, str], ...] = (
    ("youtube", "YouTube"),
    ("facebook", "Facebook"),
)
UNKNOWN_CHANNEL = "Unknown"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 text with ``Z`` or an offset, as the UTC instant; other text is NULL.

    Text without a zone, epoch numbers and words such as "not available"
    are rejected by the pattern before the cast, so a session zone can never
    leak into the result; impossible dates fail the cast and become NULL.
    """
    c = _as_col(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def parse_iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` calendar date; NULL, '' or impossible dates are NULL."""
    c = _as_col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def path_ingest_date(path: Column | str) -> Column:
    """Ingest date written in a landed page path (``.../ingest_date=yyyy-MM-dd/...``)."""
    return parse_iso_date(F.regexp_extract(_as_col(path), r"ingest_date=(\d{4}-\d{2}-\d{2})", 1))


def path_media_id(path: Column | str) -> Column:
    """Media folder of a landed page, as text exactly as written; NULL without one.

    The folder name is never cast, so ids that look numeric keep their
    leading zeros.
    """
    path = _as_col(path)
    return F.when(
        path.contains("media_id="), F.regexp_extract(path, r"media_id=([^/]*)", 1)
    )


def path_feed(path: Column | str) -> Column:
    """Feed folder of a landed page: the segment just above ``ingest_date=``."""
    return F.regexp_extract(_as_col(path), r"(?:^|/)([^/]+)/ingest_date=", 1)


def page_number(page: Column) -> Column:
    """A page number as written in file names: four digits at least, never cut."""
    return F.when(page.isNotNull(), F.format_string("%04d", page))


def path_page(path: Column | str) -> Column:
    """Page number NNNN of ``page_NNNN.json``."""
    digits = F.regexp_extract(_as_col(path), r"page_(\d+)\.json", 1)
    return F.when(digits != "", digits.try_cast("int"))


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date (NULL date gives NULL)."""
    d = _as_col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def classify_channel(
    title: Column | str,
    rules: Sequence[tuple[str, str]] = CHANNEL_RULES,
    default: str = UNKNOWN_CHANNEL,
) -> Column:
    """Channel from the title by an ordered, case-insensitive substring rule.

    The first rule whose word occurs in the lower-cased title wins; a NULL
    title or one that matches nothing gives ``default``.
    """
    title = F.lower(_as_col(title))
    expr = None
    for word, channel in rules:
        cond = F.coalesce(title.contains(word.lower()), F.lit(False))
        expr = F.when(cond, F.lit(channel)) if expr is None else expr.when(cond, F.lit(channel))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL: the text after ``://`` up to ``/ ? #`` or ``:``.

    NULL when the URL is NULL or has no scheme separator.  Only the front of
    the URL is inspected by the pattern, so long query strings cost nothing
    beyond the scan.
    """
    url = _as_col(url)
    return F.when(
        url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))
    )
