"""Reports: standard minutes per engineer for a date range or a month.

A report joins ledger lines to the catalog on the exact service name,
multiplies quantity by standard minutes and sums per engineer, rounding
once to three decimals with halves away from zero.  Uncatalogued work drops
out of every report (``orphan_works`` shows it); an engineer with no
catalogued line in the period is absent, not zero.  Rows carry no order.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.numbers import EXACT, exact_sum, is_huge, line_minutes, round_half_away
from minutebook.functions.timeparse import month_key, ntz_literal, parse_iso_date

_FORM_DATE = re.compile(r"\d{4}-\d{1,2}-\d{1,2}")


def read_form_date(text: str) -> dt.date:
    """A report form bound (``2025-3-1`` or ``2025-03-01``) as a date.

    Raises ``ValueError`` for impossible dates (2025-02-30) and other forms
    (01.03.2025, 2025/03/01).
    """
    if text is None or not _FORM_DATE.fullmatch(text):
        raise ValueError(f"unreadable date: {text!r}")
    y, m, d = (int(p) for p in text.split("-"))
    return dt.date(y, m, d)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _range_filter(ledger: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """worked_at in [lo, hi): literal bounds reach the Parquet scan as pushed
    filters; on a month-partitioned ledger the same bounds on ``month``
    prune partitions."""
    cond = (F.col("worked_at") >= ntz_literal(lo)) & (F.col("worked_at") < ntz_literal(hi))
    if "month" in ledger.columns:
        last = hi - dt.timedelta(seconds=1)
        cond = cond & (F.col("month") >= F.lit(lo.strftime("%Y-%m"))) \
                    & (F.col("month") <= F.lit(last.strftime("%Y-%m")))
    return ledger.where(cond)


def filter_date_range(ledger: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of whole days from ``start`` 00:00:00 through ``end`` 23:59:59.

    Start after end gives no rows; an unreadable bound raises ValueError.
    """
    s, e = read_form_date(start), read_form_date(end)
    lo = dt.datetime.combine(s, dt.time())
    hi = dt.datetime.combine(e + dt.timedelta(days=1), dt.time())
    if hi <= lo:
        return ledger.limit(0)
    return _range_filter(ledger, lo, hi)


def filter_current_month(ledger: DataFrame, as_of) -> DataFrame:
    """Rows of the whole calendar month of ``as_of``, later days included."""
    d = _as_date(as_of)
    lo = dt.datetime(d.year, d.month, 1)
    hi = dt.datetime(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return _range_filter(ledger, lo, hi)


def filter_months(ledger: DataFrame, first: str, last: str) -> DataFrame:
    """Rows of the months ``first`` to ``last`` (``yyyy-MM``), both included."""
    lo, end = (dt.datetime.strptime(m, "%Y-%m") for m in (first, last))
    hi = dt.datetime(end.year + end.month // 12, end.month % 12 + 1, 1)
    return _range_filter(ledger, lo, hi) if lo < hi else ledger.limit(0)


def join_standard_time(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each ledger row with its service's standard minutes (inner join on the
    exact name).  The catalog is a small dimension: the planner broadcasts
    it when its measured size is under the broadcast threshold and falls
    back to a shuffle join otherwise."""
    return ledger.join(catalog.select("work", "minutes"), "work", "inner") \
                 .select(*ledger.columns, "minutes")


def orphan_works(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ledger rows whose work matches no catalog name exactly (all months)."""
    return ledger.join(catalog.select("work"), "work", "left_anti").select(*ledger.columns)


def minutes_by_engineer(joined: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum quantity x minutes per engineer (and any extra keys), rounded once.

    Sums are exact decimals, so totals do not depend on partitioning.
    """
    keys = [*extra_keys, "engineer"]
    return (joined.groupBy(*keys)
            .agg(round_half_away(exact_sum(line_minutes())).alias("total_minutes")))


def round_minutes(joined: DataFrame) -> DataFrame:
    """Per engineer: ``raw`` exact sum of line minutes and its rounded total."""
    return (joined.groupBy("engineer")
            .agg(exact_sum(line_minutes()).alias("_raw"))
            .select("engineer", F.col("_raw").cast("double").alias("raw"),
                    round_half_away("_raw").alias("total_minutes")))


def report_date_range(ledger: DataFrame, catalog: DataFrame, start: str, end: str) -> DataFrame:
    """Standard minutes per engineer from ``start`` to ``end``, both whole days."""
    return minutes_by_engineer(join_standard_time(filter_date_range(ledger, start, end), catalog))


def report_current_month(ledger: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Standard minutes per engineer for the calendar month of ``as_of``."""
    return minutes_by_engineer(join_standard_time(filter_current_month(ledger, as_of), catalog))


def wants_range(choice, start, end) -> bool:
    """The form asks for a date range only for choice 'custom' with both bounds."""
    return choice == "custom" and bool(start) and bool(end)


def report_period(ledger: DataFrame, catalog: DataFrame, choice, start, end, as_of) -> DataFrame:
    """The date-range report for 'custom' with both bounds, else the month of ``as_of``.

    With 'custom' and both bounds present an unreadable bound raises
    ValueError; a missing or empty bound, or any other choice, falls back to
    the current month.
    """
    if wants_range(choice, start, end):
        return report_date_range(ledger, catalog, start, end)
    return report_current_month(ledger, catalog, as_of)


def last_work_date(ledger: DataFrame) -> DataFrame:
    """Exactly one row: the latest worked_at in the ledger (NULL when empty)."""
    return ledger.agg(F.max("worked_at").alias("last_work_at"))


def report_with_freshness(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """The page's rows: each report row with the ledger's latest work time.

    Freshness ignores the period and the catalog.  It is attached as a
    scalar subquery (no join).  An empty report still yields one row, with
    NULL engineer and total, so the freshness is never lost.
    """
    last = last_work_date(ledger).scalar()
    rows = report.select("engineer", "total_minutes", last.alias("last_work_at"))
    # Looking at whole rows, this reads the same shuffled report as ``rows`` does.
    empty = (report.agg(F.max(F.struct("engineer", "total_minutes")).alias("_any")).where(F.col("_any").isNull())
             .select(F.lit(None).cast("string").alias("engineer"),
                     F.lit(None).cast("double").alias("total_minutes"),
                     last.alias("last_work_at")))
    return rows.unionByName(empty)


def report_json(report: DataFrame) -> DataFrame:
    """Each report row as the refresh response writes it: ``[engineer, total]``."""
    pair = F.array(F.col("engineer").cast("variant"), F.col("total_minutes").cast("variant"))
    return report.select("engineer", F.to_json(pair).alias("json"))


def monthly_minutes_history(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Standard minutes per month and engineer over the whole ledger, as every
    monthly report would give them under the current catalog."""
    joined = join_standard_time(ledger, catalog)
    if "month" not in joined.columns:
        joined = joined.withColumn("month", month_key("worked_at"))
    return minutes_by_engineer(joined, "month").select("month", "engineer", "total_minutes")


def engineer_service_mix(joined: DataFrame) -> DataFrame:
    """Which services make up each engineer's total.

    Per engineer and service: catalogued lines, quantity, standard minutes
    (rounded once) and ``share``, the service's exact minutes over the
    engineer's exact total, rounded to four decimals (NULL when that total
    is zero).  The grouped sums combine map-side; the per-engineer total is
    a window over the grouped rows, one per engineer and service.
    """
    w = Window.partitionBy("engineer")
    grouped = (joined.groupBy("engineer", "work")
               .agg(F.count(F.lit(1)).alias("n_lines"),
                    exact_sum(F.col("quantity")).alias("_q"),
                    exact_sum(line_minutes()).alias("_m")))
    total = F.sum("_m").over(w)
    return grouped.select(
        "engineer", "work", "n_lines",
        F.col("_q").alias("quantity"),
        round_half_away("_m").alias("total_minutes"),
        round_half_away(F.when(total != 0, F.col("_m").cast("double") / total.cast("double")), 4)
        .alias("share"))


def ticket_minutes(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Standard minutes and billed amount per ticket over all its lines.

    One row per non-NULL ticket: all its lines, how many of them are not
    catalogued, distinct engineers, first and last work time, the billed
    amount (exact sum, two decimals) and the standard minutes of its
    catalogued lines (exact sum rounded once; NULL when none is catalogued).
    Lines without a ticket belong to no ticket and are left out.  The
    catalog joins as a dimension (broadcast while small); a ticket with many
    lines is summed map-side before the shuffle.
    """
    lines = (ledger.where(F.col("order_id").isNotNull())
             .join(catalog.select("work", "minutes"), "work", "left"))
    return (lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("minutes").isNull()).alias("n_uncatalogued"),
                 F.countDistinct("engineer").alias("n_engineers"),
                 F.min("worked_at").alias("first_work_at"),
                 F.max("worked_at").alias("last_work_at"),
                 exact_sum(F.col("amount")).alias("_a"),
                 exact_sum(line_minutes()).alias("_m"))
            .select("order_id", "n_lines", "n_uncatalogued", "n_engineers",
                    "first_work_at", "last_work_at",
                    round_half_away("_a", 2).alias("amount"),
                    round_half_away("_m").alias("total_minutes")))


# ------------------------------------------------------- many requests at once


def request_bounds(requests: DataFrame) -> DataFrame:
    """Day bounds each report-page request asks for: ``request_id, lo, hi``.

    ``as_of`` is the date of ``requested_at``.  'custom' with both bounds
    non-empty asks for [start, end]; a request whose bounds are then
    unreadable asks for nothing and is dropped.  Anything else asks for the
    calendar month of ``as_of``.  Requests on other routes are ignored.
    """
    as_of = F.to_date("requested_at")
    custom = ((F.col("date_choice") == F.lit("custom"))
              & (F.coalesce(F.length("start_date"), F.lit(0)) > 0)
              & (F.coalesce(F.length("end_date"), F.lit(0)) > 0))
    lo = F.when(custom, parse_iso_date("start_date")).otherwise(F.trunc(as_of, "month"))
    hi = F.when(custom, parse_iso_date("end_date")).otherwise(F.last_day(as_of))
    return (requests.where(F.col("route") == F.lit("/"))
            .select("request_id", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))))


def daily_prefix(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per engineer and day, running totals since the engineer's first day.

    ``cum`` is the exact running sum of line minutes and ``cnt`` the running
    count of catalogued lines, on every day from the engineer's first day to
    the ledger's last day (days without work repeat the previous value).
    The table has one row per engineer and calendar day, however many ledger
    rows there are; the window runs per engineer over days only.  ``huge``
    lists the days whose lines are beyond exact sums (a mistyped quantity).
    """
    value = line_minutes()
    daily = (join_standard_time(ledger, catalog)
             .groupBy("engineer", F.to_date("worked_at").alias("day"))
             .agg(F.sum(F.when(~is_huge(value), value.cast(EXACT))).alias("s"), F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(is_huge(value), value)).alias("huge")))
    last_day = daily.agg(F.max("day")).scalar()
    spans = (daily.groupBy("engineer")
             .agg(F.min("day").alias("first_day"),
                  F.collect_list(F.when(F.col("huge").isNotNull(), F.struct("day", "huge"))).alias("huge"))
             .select("engineer", "huge", F.explode(F.sequence("first_day", last_day)).alias("day")))
    w = Window.partitionBy("engineer").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (spans.join(daily.drop("huge"), ["engineer", "day"], "left")
            .select("engineer", "day", "huge",
                    F.sum(F.coalesce("s", F.lit(0).cast("decimal(38,10)"))).over(w).alias("cum"),
                    F.sum(F.coalesce("n", F.lit(0))).over(w).alias("cnt")))


def answer_requests(bounds: DataFrame, prefix: DataFrame) -> DataFrame:
    """Reports for many day ranges at once: ``request_id, engineer, total_minutes``.

    For a range [lo, hi] an engineer's total is cum(hi) - cum(lo - 1), exact
    in decimals, and the engineer appears when cnt(hi) - cnt(lo - 1) > 0.
    Both lookups are equi-joins on the day (``hi`` clamped to the last day
    held), so no range is ever paired with individual ledger rows and no
    range or cross join is planned.  Each range is answered once, however many
    requests ask for it, and requests meet the finished reports last: what is
    shuffled are requests, not their answers.
    """
    last_day = prefix.agg(F.max("day")).scalar()
    asked = (bounds.withColumn("hi_c", F.least("hi", last_day))
             .where(F.col("lo") <= F.col("hi_c"))
             .select("request_id", F.date_sub("lo", 1).alias("before"), "hi_c"))
    ranges = asked.select("before", "hi_c").distinct()
    at_hi = (ranges.join(prefix.select(F.col("day").alias("hi_c"), "engineer", "huge",
                                  F.col("cum").alias("cum_hi"), F.col("cnt").alias("cnt_hi")),
                    "hi_c", "inner"))
    at_lo = prefix.select("engineer", F.col("day").alias("before"),
                          F.col("cum").alias("cum_lo"), F.col("cnt").alias("cnt_lo"))
    both = at_hi.join(at_lo, ["engineer", "before"], "left")
    zero = F.lit(0).cast("decimal(38,10)")
    exact = F.col("cum_hi") - F.coalesce("cum_lo", zero)
    huge = F.filter("huge", lambda x: (x["day"] > F.col("before")) & (x["day"] <= F.col("hi_c")))
    total = F.when(F.size(huge) == 0, round_half_away(exact)).otherwise(
        F.aggregate(huge, exact.cast("double"), lambda s, x: s + x["huge"]))
    reports = (both.where(F.col("cnt_hi") - F.coalesce("cnt_lo", F.lit(0)) > 0)
               .select("before", "hi_c", "engineer", total.alias("total_minutes")))
    return asked.join(reports, ["before", "hi_c"]).select("request_id", "engineer", "total_minutes")


def answer_page_requests(requests: DataFrame, ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """The report every logged report-page request asked for."""
    return answer_requests(request_bounds(requests), daily_prefix(ledger, catalog))
