"""DataFrame -> DataFrame building blocks: normalising snapshots,
reconciliation and reports."""
