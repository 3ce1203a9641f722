"""Tests that end-to-end jobs shuffle less data than one full shuffle of their transactions."""

import pytest

from ledgerloom.catalogue import QUERIES
from tests.shuffle_budget import assert_aggregated_once


def test_analytics_layer_aggregates_transactions_once(spark, tmp_path):
    assert_aggregated_once(spark, QUERIES["analytics_layer_run"], tmp_path)
