"""Reference SQL (DuckDB dialect) for the jobs in :mod:`minutebook.plans.jobs`.

Each constant states, as a plain query over the project tables (registered
as views under their own names), what one job returns.  The tests run both
and compare; the SQL is written for clarity, not speed (``answer_page_requests``
is a brute-force range join, where the job uses running daily totals).
Jobs that pick an input from the data pick it here the same way.
"""

from __future__ import annotations

# An optionally signed decimal with at most one dot and an optional exponent.
_DECIMAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
# Work-log export names: Report-MM-YYYY.xls and Report-MM-YYYY (n).xls.
_PERIOD = r"'^Report-(0[1-9]|1[0-2])-([0-9]{4})( \([0-9]+\))?\.xls$'"
# Export date-time text: yyyy-MM-dd, a space or 'T', HH:mm:ss, optional fraction.
_WORK_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'"
# Form dates: yyyy-M-d.
_FORM_DATE = r"'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _decimal(text: str) -> str:
    return (f"CASE WHEN regexp_matches({text}, {_DECIMAL}) AND isfinite(TRY_CAST({text} AS DOUBLE))"
            f" THEN TRY_CAST({text} AS DOUBLE) END")


def _plain_decimal(x: str) -> str:
    return _decimal(_strip(x))


def _comma_decimal(x: str) -> str:
    return _decimal(f"replace({_strip(x)}, ',', '.')")


def _period(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_PERIOD}) THEN regexp_extract({x}, {_PERIOD}, 1)"
            f" || '-' || regexp_extract({x}, {_PERIOD}, 2) END")


def _work_ts(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_WORK_TS}) THEN "
            f"try_strptime(replace(substr({x}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


def _form_date(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_FORM_DATE}) THEN "
            f"CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


_EXACT = "CAST(l.quantity * c.minutes AS DECIMAL(38, 10))"
_TOTAL = f"CAST(round(sum({_EXACT}), 3) AS DOUBLE)"

# The date of the ledger's latest work, and the report bounds the jobs use:
# whole days from the first day of the month three months before it.
_AS_OF = "(SELECT CAST(max(worked_at) AS DATE) FROM work_ledger)"
_RANGE_LO = f"CAST(date_trunc('month', {_AS_OF}) - INTERVAL 3 MONTH AS TIMESTAMP)"
_RANGE_HI = f"CAST({_AS_OF} + INTERVAL 1 DAY AS TIMESTAMP)"
_MONTH_LO = f"CAST(date_trunc('month', {_AS_OF}) AS TIMESTAMP)"
_MONTH_HI = f"CAST(date_trunc('month', {_AS_OF}) + INTERVAL 1 MONTH AS TIMESTAMP)"
_LEDGER = "row_id, worked_at, engineer, order_id, work, quantity, amount"

FORM_DATES_SQL = f"""
SELECT request_id, start_day, end_day,
       start_day IS NOT NULL AS start_ok, end_day IS NOT NULL AS end_ok
FROM (SELECT request_id, {_form_date('start_date')} AS start_day,
             {_form_date('end_date')} AS end_day
      FROM page_requests)"""

DAY_BOUNDS_SQL = f"""
SELECT request_id, CAST({_form_date('start_date')} AS TIMESTAMP) AS start_at,
       CAST({_form_date('end_date')} AS TIMESTAMP) + INTERVAL 86399 SECOND AS end_at
FROM page_requests"""

PERIOD_FILE_NAME_SQL = """
SELECT request_id, 'Report-' || strftime(requested_at, '%m-%Y') || '.xls' AS file_name
FROM page_requests"""

LINE_MINUTES_SQL = """
SELECT l.row_id, l.quantity * c.minutes AS line_minutes
FROM work_ledger l JOIN service_catalog c ON l.work = c.work"""

ROUNDED_TOTALS_SQL = f"""
SELECT l.engineer, CAST(sum({_EXACT}) AS DOUBLE) AS raw, {_TOTAL} AS total_minutes
FROM work_ledger l JOIN service_catalog c ON l.work = c.work
GROUP BY l.engineer"""

TYPED_CELLS_SQL = f"""
SELECT file_id, src_row, ticket_no AS order_id, {_plain_decimal('amount_uah')} AS amount,
       technician AS engineer, service_labor AS work
FROM work_log_rows"""

REFRESH_ACTION_SQL = """
SELECT request_id, action,
       CASE action WHEN 'report' THEN 'work_log' WHEN 'work-list' THEN 'catalog'
                   ELSE 'none' END AS load
FROM (SELECT request_id,
             CASE WHEN json_valid(json_body) AND json_type(json_body) = 'OBJECT'
                       AND json_type(json_extract(json_body, '$.action')) = 'VARCHAR'
                  THEN json_extract_string(json_body, '$.action') END AS action
      FROM page_requests WHERE route = '/update_reports')"""

WORK_LOG_SCAN_SQL = """
SELECT f.export_id, r.file_id, f.path AS src_file, r.src_row, r.date_and_time, r.technician,
       r.ticket_no, r.service_labor, r.quantity, r.amount_uah
FROM work_log_rows r JOIN export_files f ON r.file_id = f.file_id
WHERE f.kind = 'work_log'"""

CATALOG_SCAN_SQL = """
SELECT f.export_id, r.file_id, f.path AS src_file, r.src_row, r.category, r.name,
       r.duration_minutes
FROM catalog_rows r JOIN export_files f ON r.file_id = f.file_id
WHERE f.kind = 'catalog'"""

PERIOD_FILES_SQL = f"""
WITH first_period AS (
  SELECT {_period('file_name')} AS p FROM export_files
  WHERE kind = 'work_log' AND {_period('file_name')} IS NOT NULL
  ORDER BY exported_at, export_id LIMIT 1)
SELECT file_id, export_id, {_period('file_name')} AS period, file_name, exported_at, landed_at
FROM export_files
WHERE kind = 'work_log' AND {_period('file_name')} = (SELECT p FROM first_period)"""

LATEST_EXPORTS_SQL = f"""
WITH listed AS (
  SELECT *, CASE WHEN kind = 'work_log' THEN {_period('file_name')} END AS period
  FROM export_files),
groups AS (
  SELECT DISTINCT kind, period, export_id, exported_at FROM listed
  WHERE kind = 'catalog' OR period IS NOT NULL),
winners AS (
  SELECT kind, period, export_id, exported_at FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, period
                                 ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM groups) WHERE rn = 1),
all_rows AS (SELECT file_id FROM work_log_rows UNION ALL SELECT file_id FROM catalog_rows)
SELECT w.kind, w.period, w.export_id, w.exported_at,
       (SELECT count(*) FROM all_rows a JOIN listed f ON a.file_id = f.file_id
        WHERE f.export_id = w.export_id) AS n_rows
FROM winners w"""

STANDARD_TIME_SQL = """
SELECT l.row_id, l.worked_at, l.engineer, l.order_id, l.work, l.quantity, l.amount, c.minutes
FROM work_ledger l JOIN service_catalog c ON l.work = c.work"""

ORPHAN_ROWS_SQL = f"""
SELECT {_LEDGER} FROM work_ledger l
WHERE NOT EXISTS (SELECT 1 FROM service_catalog c WHERE c.work = l.work)"""

ALL_TIME_TOTALS_SQL = f"""
SELECT l.engineer, {_TOTAL} AS total_minutes
FROM work_ledger l JOIN service_catalog c ON l.work = c.work
GROUP BY l.engineer"""

LATEST_WORK_SQL = "SELECT max(worked_at) AS last_work_at FROM work_ledger"

MONTHLY_TOTALS_SQL = f"""
SELECT strftime(l.worked_at, '%Y-%m') AS month, l.engineer, {_TOTAL} AS total_minutes
FROM work_ledger l JOIN service_catalog c ON l.work = c.work
GROUP BY 1, 2"""

WHOLE_SECONDS_SQL = f"""
SELECT file_id, src_row, worked_at, strftime(worked_at, '%Y-%m-%d %H:%M:%S') AS text
FROM (SELECT file_id, src_row, {_work_ts('date_and_time')} AS worked_at FROM work_log_rows)"""

QUANTITY_VALUES_SQL = f"""
SELECT file_id, src_row, v AS quantity_value, quantity IS NULL OR v IS NOT NULL AS valid
FROM (SELECT file_id, src_row, quantity, {_comma_decimal('quantity')} AS v FROM work_log_rows)"""

MONTH_OF_WORK_SQL = "SELECT row_id, strftime(worked_at, '%Y-%m') AS month FROM work_ledger"

CATALOG_MINUTES_SQL = f"""
SELECT file_id, src_row, name AS work, {_plain_decimal('duration_minutes')} AS minutes
FROM catalog_rows"""

WORK_LOG_CELLS_SQL = """
SELECT r.file_id, r.src_row,
  CASE WHEN list_contains(f.headers, 'Date and time') THEN r.date_and_time END AS worked_at_text,
  CASE WHEN list_contains(f.headers, 'Technician') THEN r.technician END AS engineer,
  CASE WHEN list_contains(f.headers, 'Ticket #') THEN r.ticket_no END AS order_id,
  CASE WHEN list_contains(f.headers, 'Service/Labor') THEN r.service_labor END AS work,
  CASE WHEN list_contains(f.headers, 'Quantity') THEN r.quantity END AS quantity_text,
  CASE WHEN list_contains(f.headers, 'Amount, ₴') THEN r.amount_uah END AS amount_text
FROM work_log_rows r JOIN export_files f ON r.file_id = f.file_id
WHERE f.kind = 'work_log'"""

RECENT_RANGE_ROWS_SQL = f"""
SELECT {_LEDGER} FROM work_ledger
WHERE worked_at >= {_RANGE_LO} AND worked_at < {_RANGE_HI}"""

LATEST_MONTH_ROWS_SQL = f"""
SELECT {_LEDGER} FROM work_ledger
WHERE worked_at >= {_MONTH_LO} AND worked_at < {_MONTH_HI}"""

RECENT_RANGE_TOTALS_SQL = f"""
SELECT l.engineer, {_TOTAL} AS total_minutes
FROM work_ledger l JOIN service_catalog c ON l.work = c.work
WHERE l.worked_at >= {_RANGE_LO} AND l.worked_at < {_RANGE_HI}
GROUP BY l.engineer"""

LATEST_MONTH_TOTALS_SQL = f"""
SELECT l.engineer, {_TOTAL} AS total_minutes
FROM work_ledger l JOIN service_catalog c ON l.work = c.work
WHERE l.worked_at >= {_MONTH_LO} AND l.worked_at < {_MONTH_HI}
GROUP BY l.engineer"""

RECENT_RANGE_TOTALS_FRESHNESS_SQL = f"""
SELECT engineer, total_minutes, (SELECT max(worked_at) FROM work_ledger) AS last_work_at
FROM ({RECENT_RANGE_TOTALS_SQL})"""

RECENT_MONTHS_SQL = f"""
SELECT {_LEDGER}, strftime(worked_at, '%Y-%m') AS month FROM work_ledger
WHERE strftime(worked_at, '%Y-%m') BETWEEN
      strftime(date_trunc('month', {_AS_OF}) - INTERVAL 2 MONTH, '%Y-%m')
  AND strftime({_AS_OF}, '%Y-%m')"""

REFUSED_EXPORTS_SQL = f"""
WITH wl AS (SELECT * FROM export_files WHERE kind = 'work_log'),
required AS (SELECT unnest(['Date and time', 'Technician', 'Ticket #', 'Service/Labor',
                            'Quantity', 'Amount, ₴']) AS h),
missing AS (
  SELECT wl.export_id, 'missing_header:' || required.h AS reason
  FROM wl, required WHERE NOT list_contains(coalesce(wl.headers, []), required.h)),
cells AS (
  SELECT wl.export_id,
    CASE WHEN list_contains(wl.headers, 'Date and time') THEN r.date_and_time END AS ts,
    CASE WHEN list_contains(wl.headers, 'Quantity') THEN r.quantity END AS q
  FROM work_log_rows r JOIN wl ON r.file_id = wl.file_id),
bad AS (
  SELECT export_id, 'bad_timestamp' AS reason FROM cells WHERE {_work_ts('ts')} IS NULL
  UNION ALL
  SELECT export_id, 'bad_quantity' FROM cells
  WHERE q IS NOT NULL AND {_comma_decimal('q')} IS NULL),
periods AS (SELECT export_id, min({_period('file_name')}) AS period FROM wl GROUP BY 1)
SELECT o.export_id, p.period, o.reason, count(*) AS n
FROM (SELECT * FROM missing UNION ALL SELECT * FROM bad) o
LEFT JOIN periods p ON o.export_id = p.export_id
GROUP BY o.export_id, p.period, o.reason"""

REQUEST_TOTALS_SQL = f"""
WITH asked AS (
  SELECT request_id, CAST(requested_at AS DATE) AS as_of,
         date_choice = 'custom' AND coalesce(length(start_date), 0) > 0
           AND coalesce(length(end_date), 0) > 0 AS custom,
         {_form_date('start_date')} AS s, {_form_date('end_date')} AS e
  FROM page_requests WHERE route = '/'),
bounds AS (
  SELECT request_id,
         CASE WHEN custom THEN s ELSE CAST(date_trunc('month', as_of) AS DATE) END AS lo,
         CASE WHEN custom THEN e ELSE last_day(as_of) END AS hi
  FROM asked)
SELECT b.request_id, l.engineer, {_TOTAL} AS total_minutes
FROM bounds b
JOIN work_ledger l ON l.worked_at >= CAST(b.lo AS TIMESTAMP)
                  AND l.worked_at < CAST(b.hi + INTERVAL 1 DAY AS TIMESTAMP)
JOIN service_catalog c ON l.work = c.work
WHERE b.lo IS NOT NULL AND b.hi IS NOT NULL AND b.lo <= b.hi
GROUP BY b.request_id, l.engineer"""


# ------------------------------------------------ one work-log export, staged
#
# The sample export: the first work-log export (by exported_at, export_id)
# that has rows, names a month and has no offence.  Its rows are staged with
# seq = position after ordering files by landed_at, file_id, then src_row.

_OFFENCES = f"""
wl AS (SELECT * FROM export_files WHERE kind = 'work_log'),
required AS (SELECT unnest(['Date and time', 'Technician', 'Ticket #', 'Service/Labor',
                            'Quantity', 'Amount, ₴']) AS h),
lens AS (SELECT file_id, max(src_row) AS n, count(*) AS c FROM work_log_rows GROUP BY 1),
offsets AS (
  SELECT wl.*, coalesce(sum(coalesce(lens.n, 0)) OVER (
           PARTITION BY wl.export_id ORDER BY wl.landed_at, wl.file_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset
  FROM wl LEFT JOIN lens ON wl.file_id = lens.file_id),
cells AS (
  SELECT o.export_id, o.path AS src_file, r.src_row, o.offset + r.src_row AS seq,
    CASE WHEN list_contains(o.headers, 'Date and time') THEN r.date_and_time END AS ts,
    CASE WHEN list_contains(o.headers, 'Technician') THEN r.technician END AS engineer,
    CASE WHEN list_contains(o.headers, 'Ticket #') THEN r.ticket_no END AS order_id,
    CASE WHEN list_contains(o.headers, 'Service/Labor') THEN r.service_labor END AS work,
    CASE WHEN list_contains(o.headers, 'Quantity') THEN r.quantity END AS q,
    CASE WHEN list_contains(o.headers, 'Amount, ₴') THEN r.amount_uah END AS a
  FROM work_log_rows r JOIN offsets o ON r.file_id = o.file_id),
offences AS (
  SELECT wl.export_id, wl.path AS src_file, CAST(NULL AS BIGINT) AS src_row,
         'missing_header:' || required.h AS reason
  FROM wl, required WHERE NOT list_contains(coalesce(wl.headers, []), required.h)
  UNION ALL
  SELECT export_id, src_file, src_row, 'bad_timestamp' FROM cells WHERE {_work_ts('ts')} IS NULL
  UNION ALL
  SELECT export_id, src_file, src_row, 'bad_quantity' FROM cells
  WHERE q IS NOT NULL AND {_comma_decimal('q')} IS NULL)"""

_SAMPLE = _OFFENCES + f""",
exports AS (
  SELECT wl.export_id, max(wl.exported_at) AS x, min({_period('wl.file_name')}) AS period,
         coalesce(sum(lens.c), 0) AS n_rows
  FROM wl LEFT JOIN lens ON wl.file_id = lens.file_id GROUP BY 1),
sample AS (
  SELECT export_id, period FROM exports
  WHERE n_rows > 0 AND period IS NOT NULL
    AND export_id NOT IN (SELECT export_id FROM offences)
  ORDER BY x, export_id LIMIT 1),
scope AS (
  SELECT CAST(make_date(CAST(substr(period, 4, 4) AS INT), CAST(substr(period, 1, 2) AS INT), 1)
              AS TIMESTAMP) AS lo FROM sample),
staged AS (
  SELECT src_file, src_row, seq, {_work_ts('ts')} AS worked_at, engineer, order_id, work,
         {_comma_decimal('q')} AS quantity, {_plain_decimal('a')} AS amount
  FROM cells WHERE export_id = (SELECT export_id FROM sample)),
valid AS (
  SELECT * FROM staged
  WHERE worked_at IS NOT NULL AND engineer IS NOT NULL AND work IS NOT NULL
    AND quantity IS NOT NULL),
first_wins AS (
  SELECT src_file, src_row, seq, worked_at, engineer, order_id, work, quantity, amount
  FROM (SELECT *, row_number() OVER (PARTITION BY worked_at, engineer, order_id, work
                                     ORDER BY seq) AS rn
        FROM valid WHERE order_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT * FROM valid WHERE order_id IS NULL),
first_wins_null_equal AS (
  SELECT src_file, src_row, seq, worked_at, engineer, order_id, work, quantity, amount
  FROM (SELECT *, row_number() OVER (PARTITION BY worked_at, engineer, order_id, work
                                     ORDER BY seq) AS rn
        FROM valid) WHERE rn = 1),
in_scope AS (
  SELECT * FROM staged
  WHERE worked_at >= (SELECT lo FROM scope)
    AND worked_at < (SELECT lo + INTERVAL 1 MONTH FROM scope)),
kept AS (
  SELECT l.* FROM work_ledger l
  WHERE l.worked_at < (SELECT lo FROM scope)
     OR l.worked_at >= (SELECT lo + INTERVAL 1 MONTH FROM scope)
     OR EXISTS (SELECT 1 FROM in_scope s
                WHERE s.worked_at = l.worked_at
                  AND (s.engineer IS NULL OR l.engineer IS NULL OR s.engineer = l.engineer)
                  AND (s.order_id IS NULL OR l.order_id IS NULL OR s.order_id = l.order_id)
                  AND (s.work IS NULL OR l.work IS NULL OR s.work = l.work)
                  AND (s.quantity IS NULL OR l.quantity IS NULL OR s.quantity = l.quantity)))"""

_STAGED_COLS = "src_file, src_row, seq, worked_at, engineer, order_id, work, quantity, amount"
_LEDGER_ONLY = "worked_at, engineer, order_id, work, quantity, amount"

STAGED_SNAPSHOT_SQL = f"WITH {_SAMPLE} SELECT {_STAGED_COLS} FROM staged"

REQUIRED_ROWS_SQL = f"WITH {_SAMPLE} SELECT {_STAGED_COLS} FROM valid"

FIRST_PER_KEY_SQL = f"WITH {_SAMPLE} SELECT {_STAGED_COLS} FROM first_wins"

UNSTORED_KEYS_SQL = f"""WITH {_SAMPLE}
SELECT {_STAGED_COLS} FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM work_ledger l
                  WHERE l.worked_at = s.worked_at AND l.engineer = s.engineer
                    AND l.order_id = s.order_id AND l.work = s.work)"""

UNMATCHED_STORED_SQL = f"""WITH {_SAMPLE}
SELECT {_LEDGER} FROM work_ledger l
WHERE NOT EXISTS (SELECT 1 FROM staged s
                  WHERE s.worked_at = l.worked_at
                    AND (s.engineer IS NULL OR l.engineer IS NULL OR s.engineer = l.engineer)
                    AND (s.order_id IS NULL OR l.order_id IS NULL OR s.order_id = l.order_id)
                    AND (s.work IS NULL OR l.work IS NULL OR s.work = l.work)
                    AND (s.quantity IS NULL OR l.quantity IS NULL OR s.quantity = l.quantity))"""

KEPT_AFTER_DELETE_SQL = f"WITH {_SAMPLE} SELECT {_LEDGER} FROM kept"

INSERTED_WITHOUT_DELETE_SQL = f"""WITH {_SAMPLE}
SELECT {_LEDGER_ONLY} FROM work_ledger
UNION ALL
SELECT {_LEDGER_ONLY} FROM first_wins f
WHERE f.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM work_ledger l
                  WHERE l.worked_at = f.worked_at AND l.engineer = f.engineer
                    AND l.order_id = f.order_id AND l.work = f.work)"""

SYNCED_LEDGER_SQL = f"""WITH {_SAMPLE}
SELECT {_LEDGER_ONLY} FROM kept
UNION ALL
SELECT {_LEDGER_ONLY} FROM first_wins f
WHERE f.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM kept l
                  WHERE l.worked_at = f.worked_at AND l.engineer = f.engineer
                    AND l.order_id = f.order_id AND l.work = f.work)"""

SYNCED_LEDGER_NULL_EQUAL_SQL = f"""WITH {_SAMPLE}
SELECT {_LEDGER_ONLY} FROM kept
UNION ALL
SELECT {_LEDGER_ONLY} FROM first_wins_null_equal f
WHERE NOT EXISTS (SELECT 1 FROM kept l
                  WHERE l.worked_at = f.worked_at AND l.engineer = f.engineer
                    AND l.order_id IS NOT DISTINCT FROM f.order_id AND l.work = f.work)"""

COMMITTED_LEDGER_SQL = f"""
SELECT {_LEDGER_ONLY}, strftime(worked_at, '%Y-%m') AS month FROM ({SYNCED_LEDGER_SQL})"""

FIRST_OFFENDING_EXPORT_SQL = f"""WITH {_OFFENCES},
first AS (
  SELECT o.export_id FROM offences o
  JOIN (SELECT export_id, max(exported_at) AS x FROM wl GROUP BY 1) e
    ON o.export_id = e.export_id
  ORDER BY e.x, o.export_id LIMIT 1)
SELECT src_file, src_row, reason FROM offences
WHERE export_id = (SELECT export_id FROM first)"""

EMPTIED_LEDGER_SQL = f"SELECT {_LEDGER_ONLY} FROM work_ledger WHERE false"


# ------------------------------------------------ the latest catalog export

_CATALOG_SAMPLE = f"""
cat_files AS (SELECT * FROM export_files WHERE kind = 'catalog'),
latest AS (
  SELECT export_id FROM cat_files GROUP BY export_id
  ORDER BY max(exported_at) DESC, export_id DESC LIMIT 1),
cat_lens AS (SELECT file_id, max(src_row) AS n FROM catalog_rows GROUP BY 1),
cat_offsets AS (
  SELECT f.*, coalesce(sum(coalesce(cat_lens.n, 0)) OVER (
           ORDER BY f.landed_at, f.file_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset
  FROM cat_files f LEFT JOIN cat_lens ON f.file_id = cat_lens.file_id
  WHERE f.export_id = (SELECT export_id FROM latest)),
export_rows AS (
  SELECT r.src_row, o.offset + r.src_row AS seq,
    CASE WHEN list_contains(o.headers, 'Category') THEN r.category END AS category,
    CASE WHEN list_contains(o.headers, 'Name') THEN r.name END AS name,
    CASE WHEN list_contains(o.headers, 'Duration (minutes)') THEN r.duration_minutes END
      AS duration_minutes
  FROM catalog_rows r JOIN cat_offsets o ON r.file_id = o.file_id),
chosen AS (
  SELECT *, {_plain_decimal('duration_minutes')} AS minutes FROM export_rows
  WHERE category = 'Дрони'),
prefix AS (
  SELECT * FROM chosen
  WHERE seq < coalesce((SELECT min(seq) FROM chosen WHERE minutes IS NULL), 9223372036854775807)),
updates AS (
  SELECT name AS work, minutes FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn
    FROM prefix WHERE name IS NOT NULL) WHERE rn = 1),
upserted AS (
  SELECT work, minutes FROM service_catalog WHERE work NOT IN (SELECT work FROM updates)
  UNION ALL SELECT work, minutes FROM updates)"""

CHOSEN_CATEGORY_ROWS_SQL = f"""WITH {_CATALOG_SAMPLE}
SELECT src_row, category, name, duration_minutes FROM chosen"""

READABLE_PREFIX_SQL = f"WITH {_CATALOG_SAMPLE} SELECT src_row, name, minutes FROM prefix"

LAST_PER_NAME_SQL = f"""WITH {_CATALOG_SAMPLE}
SELECT name, src_row, category, duration_minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn
  FROM export_rows WHERE name IS NOT NULL) WHERE rn = 1"""

UPSERTED_CATALOG_SQL = f"WITH {_CATALOG_SAMPLE} SELECT work, minutes FROM upserted"

STRICT_UPSERTED_CATALOG_SQL = f"""WITH {_CATALOG_SAMPLE}
SELECT work, minutes FROM upserted
WHERE NOT EXISTS (SELECT 1 FROM chosen WHERE minutes IS NULL)
UNION ALL
SELECT work, minutes FROM service_catalog
WHERE EXISTS (SELECT 1 FROM chosen WHERE minutes IS NULL)"""


# What one sync of the sample export does to each staged and stored row.
LOAD_OUTCOMES_SQL = f"""WITH {_SAMPLE},
tagged AS (
  SELECT 'skipped_null' AS outcome FROM staged
  WHERE worked_at IS NULL OR engineer IS NULL OR work IS NULL OR quantity IS NULL
  UNION ALL
  SELECT 'ignored_duplicate' FROM (
    SELECT row_number() OVER (PARTITION BY worked_at, engineer, order_id, work
                              ORDER BY seq) AS rn
    FROM valid WHERE order_id IS NOT NULL) WHERE rn > 1
  UNION ALL
  SELECT CASE WHEN f.order_id IS NOT NULL AND EXISTS (
                SELECT 1 FROM kept l
                WHERE l.worked_at = f.worked_at AND l.engineer = f.engineer
                  AND l.order_id = f.order_id AND l.work = f.work)
              THEN 'ignored_existing' ELSE 'inserted' END
  FROM first_wins f
  UNION ALL
  SELECT 'deleted' FROM work_ledger l
  WHERE l.worked_at >= (SELECT lo FROM scope)
    AND l.worked_at < (SELECT lo + INTERVAL 1 MONTH FROM scope)
    AND NOT EXISTS (SELECT 1 FROM in_scope s
                    WHERE s.worked_at = l.worked_at
                      AND (s.engineer IS NULL OR s.engineer = l.engineer)
                      AND (s.order_id IS NULL OR l.order_id IS NULL OR s.order_id = l.order_id)
                      AND (s.work IS NULL OR s.work = l.work)
                      AND (s.quantity IS NULL OR s.quantity = l.quantity)))
SELECT outcome, count(*) AS n FROM tagged GROUP BY outcome"""


# Services behind each engineer's minutes over the ledger's last months.
SERVICE_MIX_SQL = f"""
WITH g AS (
  SELECT l.engineer, l.work, count(*) AS n_lines,
         sum(CAST(l.quantity AS DECIMAL(38, 10))) AS q, sum({_EXACT}) AS m
  FROM work_ledger l JOIN service_catalog c ON l.work = c.work
  WHERE l.worked_at >= {_RANGE_LO} AND l.worked_at < {_RANGE_HI}
  GROUP BY l.engineer, l.work),
t AS (SELECT *, sum(m) OVER (PARTITION BY engineer) AS em FROM g)
SELECT engineer, work, n_lines, CAST(q AS DOUBLE) AS quantity,
       CAST(round(m, 3) AS DOUBLE) AS total_minutes,
       CASE WHEN em <> 0 THEN CAST(round(CAST(CAST(m AS DOUBLE) / CAST(em AS DOUBLE)
                                          AS DECIMAL(38, 10)), 4) AS DOUBLE)
       END AS share
FROM t"""

# Standard minutes and billed amount per ticket over all its lines.
TICKET_TOTALS_SQL = f"""
SELECT l.order_id, count(*) AS n_lines, count(*) FILTER (WHERE c.minutes IS NULL) AS n_uncatalogued,
       count(DISTINCT l.engineer) AS n_engineers,
       min(l.worked_at) AS first_work_at, max(l.worked_at) AS last_work_at,
       CAST(round(sum(CAST(l.amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS amount,
       CAST(round(sum({_EXACT}), 3) AS DOUBLE) AS total_minutes
FROM work_ledger l LEFT JOIN service_catalog c ON l.work = c.work
WHERE l.order_id IS NOT NULL
GROUP BY l.order_id"""

# Per catalog export: the services it adds and those whose minutes it changes.
CATALOG_CHANGES_SQL = f"""
WITH cat_files AS (SELECT * FROM export_files WHERE kind = 'catalog'),
exports AS (SELECT export_id, max(exported_at) AS exported_at FROM cat_files GROUP BY 1),
cat_lens AS (SELECT file_id, max(src_row) AS n FROM catalog_rows GROUP BY 1),
cat_offsets AS (
  SELECT f.*, coalesce(sum(coalesce(cat_lens.n, 0)) OVER (
           PARTITION BY f.export_id ORDER BY f.landed_at, f.file_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset
  FROM cat_files f LEFT JOIN cat_lens ON f.file_id = cat_lens.file_id),
export_rows AS (
  SELECT o.export_id, o.offset + r.src_row AS seq,
    CASE WHEN list_contains(o.headers, 'Category') THEN r.category END AS category,
    CASE WHEN list_contains(o.headers, 'Name') THEN r.name END AS name,
    CASE WHEN list_contains(o.headers, 'Duration (minutes)') THEN r.duration_minutes END
      AS duration_minutes
  FROM catalog_rows r JOIN cat_offsets o ON r.file_id = o.file_id),
chosen AS (
  SELECT *, {_plain_decimal('duration_minutes')} AS minutes FROM export_rows
  WHERE category = 'Дрони'),
cuts AS (SELECT export_id, min(seq) AS cut FROM chosen WHERE minutes IS NULL GROUP BY 1),
prefix AS (
  SELECT c.* FROM chosen c LEFT JOIN cuts USING (export_id)
  WHERE cuts.cut IS NULL OR c.seq < cuts.cut),
updates AS (
  SELECT export_id, name AS work, minutes FROM (
    SELECT *, row_number() OVER (PARTITION BY export_id, name ORDER BY seq DESC) AS rn
    FROM prefix WHERE name IS NOT NULL) WHERE rn = 1),
history AS (
  SELECT u.export_id, e.exported_at, u.work, u.minutes,
         coalesce(lag(u.minutes) OVER (PARTITION BY u.work
                                      ORDER BY e.exported_at NULLS FIRST, u.export_id),
                  s.minutes) AS old_minutes
  FROM updates u JOIN exports e USING (export_id)
  LEFT JOIN service_catalog s ON s.work = u.work)
SELECT export_id, exported_at, work,
       CASE WHEN old_minutes IS NULL THEN 'added' ELSE 'changed' END AS change,
       old_minutes, minutes AS new_minutes, minutes - old_minutes AS delta
FROM history
WHERE old_minutes IS NULL OR old_minutes <> minutes"""

# Per work-log export: apply or skip, loadable rows and the months a sync rewrites.
REPLAY_PLAN_SQL = f"""WITH {_OFFENCES},
exports AS (
  SELECT wl.export_id, max(wl.exported_at) AS exported_at,
         min({_period('wl.file_name')}) AS period
  FROM wl GROUP BY 1),
n_off AS (SELECT export_id, count(*) AS n FROM offences GROUP BY 1),
loadable AS (
  SELECT export_id, strftime({_work_ts('ts')}, '%Y-%m') AS month FROM cells
  WHERE {_work_ts('ts')} IS NOT NULL AND engineer IS NOT NULL AND work IS NOT NULL
    AND {_comma_decimal('q')} IS NOT NULL),
per AS (SELECT export_id, count(*) AS n, list(DISTINCT month) AS m FROM loadable GROUP BY 1),
plan AS (
  SELECT e.export_id, e.exported_at, e.period, coalesce(o.n, 0) AS n_offences,
         coalesce(o.n, 0) = 0 AND e.period IS NOT NULL AS applies,
         coalesce(p.n, 0) AS n, coalesce(p.m, []) AS m
  FROM exports e LEFT JOIN n_off o USING (export_id) LEFT JOIN per p USING (export_id))
SELECT export_id, exported_at, period,
       CASE WHEN applies THEN 'apply' ELSE 'skip' END AS action, n_offences,
       CASE WHEN applies THEN n ELSE 0 END AS n_loadable,
       CASE WHEN applies
            THEN list_sort(list_distinct(list_concat(m, [substr(period, 4, 4) || '-' || substr(period, 1, 2)])))
            ELSE [] END AS months
FROM plan"""
