"""DataFrame -> DataFrame operators: merges, filters, rollups, reports,
rules, catalog reconciliation, completeness checks and ad planning."""
