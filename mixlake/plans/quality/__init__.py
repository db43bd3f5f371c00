"""Data quality checks: contracts, reconciliations, audits and profiling."""
