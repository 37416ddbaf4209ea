"""minutebook: work-log analytics on Spark.

A repair shop's CRM exports a monthly work log (one line per job done) and a
service catalog (standard minutes per service).  minutebook cleans and
validates those exports, reconciles each snapshot into a month-partitioned
ledger, keeps the catalog of standard times up to date, and reports the
standard minutes each engineer completed in a month or any date range, as
batch DataFrame jobs and with Structured Streaming.

Layout:

* ``functions``  - column expressions (parsing, rounding, formatting).
* ``sources``    - export listings, decoded export rows, and the stored
  ledger / catalog tables.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks: normalising a
  snapshot, reconciliation (delete / insert / upsert) and reports.
* ``plans``      - whole jobs built from the operators: sync, replay,
  refresh, quarantine, page-request answering.
* ``streaming``  - the same jobs driven by arriving exports.
"""

__version__ = "0.1.0"
