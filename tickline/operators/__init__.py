"""DataFrame-to-DataFrame operators: clean bars, series, as-of joins, alignment, correlation,
roll-ups, risk, quality checks, lookups, reconciliation, coverage, graph clusters, sketches,
principal components and learning."""
