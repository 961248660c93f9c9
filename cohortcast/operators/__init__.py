"""Table-level operators: cleaning, enrichment, clustering, matching, forecasting, regression,
evaluation, ordering, upserts and report shaping."""
