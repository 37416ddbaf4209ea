"""Normalising decoded export rows into typed ledger and catalog columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.numbers import parse_decimal, parse_decimal_comma
from minutebook.functions.timeparse import parse_work_timestamp
from minutebook.schemas import (
    CATALOG_HEADERS,
    DEFAULT_CATEGORY,
    LEDGER_COLUMNS,
    REQUIRED,
    STAGED_COLUMNS,
    WORK_LOG_HEADERS,
)


def _masked(header: str, cell: str):
    """The cell, or NULL when the file's header row lacks ``header``."""
    return F.when(F.array_contains(F.col("headers"), F.lit(header)), F.col(cell))


def project_work_log(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Pick the six work-log cells by header name and give them ledger names.

    Cells stay untyped text; a cell is NULL when its file lacks that header.
    Only files listed as work logs take part.
    """
    listed = files.where(F.col("kind") == "work_log").select("file_id", "headers")
    names = {"worked_at": "worked_at_text", "quantity": "quantity_text", "amount": "amount_text"}
    cols = [_masked(h, cell).alias(names.get(target, target))
            for h, (cell, target) in WORK_LOG_HEADERS.items()]
    return rows.join(listed, "file_id", "inner").select("file_id", "src_row", *cols)


def file_offsets(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file: ``src_file`` and the number of rows in earlier files of its export.

    Files of an export are ordered by landed_at, then file_id.  A file's
    length is its largest ``src_row`` (its 1-based row number).  Both the
    length aggregate and the running sum work on one row per file.  The result
    is as small as the listing: broadcast it, so decoded rows stay where they are.
    """
    lengths = rows.groupBy("file_id").agg(F.max("src_row").alias("n"))
    w = (Window.partitionBy("export_id").orderBy("landed_at", "file_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (files.select("export_id", "file_id", "landed_at", "headers",
                         F.col("path").alias("src_file"))
            .join(lengths, "file_id", "left")
            .withColumn("offset", F.coalesce(F.sum(F.coalesce("n", F.lit(0))).over(w), F.lit(0)))
            .drop("n", "landed_at"))


def stage_snapshot(files: DataFrame, rows: DataFrame, keep_export_id: bool = False) -> DataFrame:
    """Normalise every row of the given work-log export(s) into ledger columns.

    ``files`` lists the files of the export(s) to stage.  Duplicates, blanks
    and file order are kept: ``seq`` is the row's position in its export
    after ordering files by landed_at, file_id, then src_row.  worked_at is
    truncated to the second; quantity takes the decimal-comma rule; amount
    is a plain decimal; text cells are unchanged.
    """
    offsets = file_offsets(files.where(F.col("kind") == "work_log"), rows)
    cell = {target: _masked(h, c) for h, (c, target) in WORK_LOG_HEADERS.items()}
    out = (rows.join(F.broadcast(offsets), "file_id", "inner")
           .select(
               "export_id", "src_file", "src_row",
               (F.col("offset") + F.col("src_row")).alias("seq"),
               parse_work_timestamp(cell["worked_at"]).alias("worked_at"),
               cell["engineer"].alias("engineer"),
               cell["order_id"].alias("order_id"),
               cell["work"].alias("work"),
               parse_decimal_comma(cell["quantity"]).alias("quantity"),
               parse_decimal(cell["amount"]).alias("amount")))
    return out if keep_export_id else out.select(*STAGED_COLUMNS)


def stage_exports(files: DataFrame, rows: DataFrame, series: DataFrame) -> DataFrame:
    """The rows of the work-log exports in ``series`` (``export_id``, ``step``) as
    :func:`stage_snapshot` gives them: ledger columns, ``seq`` and the export's
    ``step``.  ``series`` and the listing are small and broadcast."""
    series = F.broadcast(series.select("export_id", "step"))
    listing = files.join(series, "export_id", "left_semi")
    own = rows.join(F.broadcast(listing.select("file_id")), "file_id", "left_semi")
    return (stage_snapshot(listing, own, keep_export_id=True).join(series, "export_id")
            .select("step", "seq", *LEDGER_COLUMNS))


def validate_batch(files: DataFrame, rows: DataFrame, keep_export_id: bool = False,
                   keep_cells: bool = False) -> DataFrame:
    """Offences that make a work-log export unloadable: ``src_file, src_row, reason``.

    * ``missing_header:<header>`` once per file lacking a required header
      (``src_row`` NULL);
    * ``bad_timestamp`` for a row whose date-time is blank or unreadable;
    * ``bad_quantity`` for a row whose quantity is present but unreadable.

    An export is valid exactly when it has no offence.  A blank technician,
    service, ticket or quantity is not an offence.  ``keep_cells`` adds the
    offending row's raw cells (NULL for a missing header), one output row
    per offence, copies of a row included.
    """
    wl = files.where(F.col("kind") == "work_log")
    required = F.array(*[F.lit(h) for h in WORK_LOG_HEADERS])
    missing = (wl.select("export_id", F.col("path").alias("src_file"),
                         F.explode(F.array_except(required, F.coalesce(
                             "headers", F.array().cast("array<string>")))).alias("h"))
               .select("export_id", "src_file", F.lit(None).cast("bigint").alias("src_row"),
                       F.concat(F.lit("missing_header:"), "h").alias("reason")))
    offsets = file_offsets(wl, rows)
    ts_cell = _masked("Date and time", "date_and_time")
    q_cell = _masked("Quantity", "quantity")
    cells = [c for c in rows.columns if c not in ("file_id", "src_row")] if keep_cells else []
    bad_rows = (rows.join(F.broadcast(offsets), "file_id", "inner")
                .select("export_id", "src_file", "src_row", *cells, F.array_compact(F.array(
                    F.when(parse_work_timestamp(ts_cell).isNull(), F.lit("bad_timestamp")),
                    F.when(q_cell.isNotNull() & parse_decimal_comma(q_cell).isNull(),
                           F.lit("bad_quantity")))).alias("reasons"))
                .where(F.size("reasons") > 0)
                .select("export_id", "src_file", "src_row", F.explode("reasons").alias("reason"),
                        *cells))
    for c in cells:
        missing = missing.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    out = missing.unionByName(bad_rows)
    return out if keep_export_id else out.drop("export_id")


def filter_required(staged: DataFrame) -> DataFrame:
    """Staged rows that carry every value the ledger requires.

    worked_at, engineer, work and quantity must be non-NULL; order_id and
    amount may be NULL.  An empty string is a value, not NULL.
    """
    return staged.dropna(subset=REQUIRED)


def coerce_cells(rows: DataFrame) -> DataFrame:
    """Typed cells of decoded work-log rows.

    The ticket stays text exactly as exported (a whole-number ticket never
    gains '.0'); the amount becomes a number or NULL; names are unchanged.
    """
    return rows.select("file_id", "src_row",
                       F.col("ticket_no").alias("order_id"),
                       parse_decimal("amount_uah").alias("amount"),
                       F.col("technician").alias("engineer"),
                       F.col("service_labor").alias("work"))


def catalog_seq(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Decoded catalog rows of the given export(s), with export_id and ``seq``
    (position in the export: files by landed_at, file_id, then src_row)."""
    offsets = file_offsets(files.where(F.col("kind") == "catalog"), rows)
    cell = {c: _masked(h, c) for h, c in CATALOG_HEADERS.items()}
    return (rows.join(F.broadcast(offsets), "file_id", "inner")
            .select("export_id", "src_file", "src_row",
                    (F.col("offset") + F.col("src_row")).alias("seq"),
                    cell["category"].alias("category"), cell["name"].alias("name"),
                    cell["duration_minutes"].alias("duration_minutes")))


def filter_category(catalog_rows: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Catalog rows of exactly one category (case, spaces and NULL never match)."""
    return catalog_rows.where(F.col("category") == F.lit(category))


def project_catalog(catalog_rows: DataFrame) -> DataFrame:
    """Service name and numeric standard minutes (no comma rule: '7,5' is NULL)."""
    return catalog_rows.select("file_id", "src_row", F.col("name").alias("work"),
                               parse_decimal("duration_minutes").alias("minutes"))
