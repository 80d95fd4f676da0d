"""Labels that neighbours contradict, and predictions that follow newly labelled specimens."""

import pytest

from tessera.operators.neighbours import FEATURES
from tessera.operators.suspect_labels import suspect_labels
from tessera.sources.tables import SPECIMENS_SCHEMA
from tessera.streaming.growing_labels import growing_labels_result, start_growing_labels
from tests.test_neighbours import SCHEMA
from tests.test_streaming import run


def test_copies_vote_on_others_but_not_on_themselves(spark):
    # Made-up specimens on a line: 1 has forty copies, 2 lies beside them.
    rows = [(1, "a", 1.0, 1.0, 1.0, 1.0, "setosa")] * 40 + [
        (2, "a", 1.1, 1.0, 1.0, 1.0, "virginica"), (3, "a", 9.0, 1.0, 1.0, 1.0, "virginica")]
    got = suspect_labels(spark.createDataFrame(rows, SCHEMA), k=3).collect()
    assert sorted(map(tuple, got)) == [(1, "setosa", "virginica", 2, 0), (2, "virginica", "setosa", 3, 0),
                                       (3, "virginica", "setosa", 2, 1)]


def test_suspects_need_neighbours_and_sound_measurements(spark):
    alone = spark.createDataFrame([(1, "a", 1.0, 1.0, 1.0, 1.0, "setosa")] * 2, SCHEMA)
    assert suspect_labels(alone).count() == suspect_labels(alone.limit(0)).count() == 0
    with pytest.raises(ValueError, match="specimen 5"):
        suspect_labels(alone.union(spark.createDataFrame([(5, "a", None, 1.0, 1.0, 1.0, None)], SCHEMA)))


def test_growing_labels_stop_on_a_bad_measurement(spark, scratch):
    bad = spark.createDataFrame([(5, "a", float("nan"), 1.0, 1.0, 1.0, None)], SCHEMA)
    bad.select(*SPECIMENS_SCHEMA.names).write.parquet(f"{scratch}/in")
    with pytest.raises(ValueError, match="specimen 5"):
        start_growing_labels(spark, f"{scratch}/in", bad, f"{scratch}/field")
    query = start_growing_labels(spark, f"{scratch}/in", bad.limit(0), f"{scratch}/work")
    with pytest.raises(Exception, match="specimen 5"):
        query.awaitTermination()
