"""Ledgerloom: turns a retail bank's raw extracts into trusted tables, marts and reports on Spark."""
