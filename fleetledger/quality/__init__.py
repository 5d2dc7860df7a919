"""Data quality checks: types, missing values, timestamps, file layouts, duplicates, orphaned keys and outliers."""
