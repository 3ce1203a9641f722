"""Data quality: profiling, duplicate analysis, referential integrity and the transaction quality gate."""
