"""Dates and times: export timestamps, form dates, month keys, file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or 'T', HH:mm:ss, an optional fraction of a second.
_WORK_TS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?$"
# Form dates: year, then one- or two-digit month and day, dash-separated.
_ISO_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"
# Work-log export names: Report-MM-YYYY.xls, later split files "Report-MM-YYYY (n).xls".
_PERIOD_NAME = r"^Report-(0[1-9]|1[0-2])-(\d{4})( \(\d+\))?\.xls$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_work_timestamp(c) -> Column:
    """Export date-time text -> whole-second TIMESTAMP_NTZ, NULL if unreadable.

    The fraction of a second is dropped, never rounded up, before any key is
    compared; impossible calendar values (Feb 30, hour 24, second 60,
    month 13) are NULL.  One pattern test, then a zone-free cast of the
    first 19 characters, so no time zone or daylight-saving gap applies.
    """
    c = _col(c)
    return F.when(c.rlike(_WORK_TS), F.substr(c, F.lit(1), F.lit(19)).try_cast("timestamp_ntz"))


def timestamp_text(c) -> Column:
    """Canonical text of a timestamp: yyyy-MM-dd HH:mm:ss."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def parse_iso_date(c) -> Column:
    """Form date text (``2025-3-1`` or ``2025-03-01``) -> DATE, NULL if unreadable.

    Empty text, impossible dates (2025-02-30) and other forms (01.03.2025,
    2025/03/01) give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-M-d"))


def day_start(d) -> Column:
    """Midnight at the start of a DATE, as TIMESTAMP_NTZ."""
    return _col(d).cast("timestamp_ntz")


def day_end(d) -> Column:
    """The last whole second (23:59:59) of a DATE, as TIMESTAMP_NTZ."""
    return _col(d).cast("timestamp_ntz") + F.expr("INTERVAL 86399 SECONDS")


def month_key(c) -> Column:
    """Year-month key ``yyyy-MM`` of a timestamp or date."""
    return F.date_format(_col(c), "yyyy-MM")


def period_file_name(c) -> Column:
    """Name of the work-log export of a timestamp's month: Report-MM-YYYY.xls."""
    return F.concat(F.lit("Report-"), F.date_format(_col(c), "MM-yyyy"), F.lit(".xls"))


def period_of_file_name(c) -> Column:
    """Period ``MM-YYYY`` named by a work-log export file name, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_PERIOD_NAME),
                  F.concat(F.regexp_extract(c, _PERIOD_NAME, 1), F.lit("-"),
                           F.regexp_extract(c, _PERIOD_NAME, 2)))


def whole_second(c) -> Column:
    """A timestamp with its fraction of a second dropped (never rounded up)."""
    return F.date_trunc("second", _col(c)).cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A Python datetime as a TIMESTAMP_NTZ literal, built from its text so
    that no session or process time zone takes part."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A Python date (or the date of a datetime, or ISO text) as a DATE literal."""
    text = value.strftime("%Y-%m-%d") if hasattr(value, "strftime") else str(value)[:10]
    return F.lit(text).cast("date")
