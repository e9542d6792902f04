"""Readers and writers: landed tables under fixed schemas, the manifest, the bulk dump,
quote-service responses, the company list, per-ticker CSV files, and published datasets."""
