"""Shared column expressions: cleaning rules, UTC date functions and monetary measures."""
