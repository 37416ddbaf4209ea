"""Sources and sinks: export listings, decoded export rows, the stored
ledger and catalog tables, and small marker files on the shared store."""
