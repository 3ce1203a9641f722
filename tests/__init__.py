"""Tests for the ledgerloom library."""
