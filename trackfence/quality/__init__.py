"""Data quality checks: counts, reconciliations and audits across the source, ledgers and published tables."""
