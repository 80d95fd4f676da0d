"""Searches over trees whose small leaves meet their queries in several blocks."""

import pytest

from tessera.operators import neighbours as nb
from tessera.sources.tables import read_table
from tests.oracle import rows_of


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(nb, "DEFAULT_LEAF_ROWS", 60)
    monkeypatch.setattr(nb, "QUERY_BLOCK", 7)


def test_accuracy_of_hidden_labels(spark, sf001, small_blocks):
    labelled = read_table(spark, sf001, "specimens").where("species IS NOT NULL")
    parts = labelled.where("specimen_id % 10 <> 0"), labelled.where("specimen_id % 10 = 0")
    assert rows_of(nb.holdout_accuracy(*parts)) == rows_of(nb.holdout_accuracy(*parts, points_per_cell=2048))
