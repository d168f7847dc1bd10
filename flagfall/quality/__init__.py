"""Data tests, data quality audits and duplicate trip handling."""
