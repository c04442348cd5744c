"""Tests that broadcasting a small set of trees assigns cells without a shuffle and yields the same neighbours."""

from __future__ import annotations

import numpy as np
import pytest

from prepspark import settings
from prepspark.operators.neighbours import nearest_neighbours
from prepspark.sources.tables import create_small_table
from tests.support import assert_same_rows, run_with_stage_metrics


@pytest.fixture
def search(spark):
    """Yield a function that searches with 100-row cells and returns the neighbours and the shuffled row count."""

    def run_search(
        rows: list[tuple], broadcast_bytes: int = settings.BROADCAST_BYTES.default
    ) -> tuple[list, int]:
        spark.conf.set(settings.BROADCAST_BYTES.key, broadcast_bytes)
        points_df = create_small_table(
            spark, rows, "id BIGINT, label STRING, vector ARRAY<DOUBLE>, wanted BOOLEAN"
        )
        neighbours, stages = run_with_stage_metrics(
            spark, lambda: nearest_neighbours(points_df).collect()
        )
        return neighbours, sum(stage.shuffleWriteRecords() for stage in stages)

    spark.conf.set(settings.NEIGHBOUR_CELL_ROWS.key, 100)
    yield run_search
    for setting in (settings.NEIGHBOUR_CELL_ROWS, settings.BROADCAST_BYTES):
        spark.conf.unset(setting.key)


def test_small_set_of_trees_is_broadcast(search):
    vectors = np.random.default_rng(8).normal(size=(700, 4)).round(1).tolist()
    labels = ["large"] * 380 + [None] * 290 + ["small"] * 29 + ["lone"]
    rows = [
        (row_id, label, vector, True)
        for row_id, (label, vector) in enumerate(zip(labels, vectors))
    ]
    rows += rows[::100]

    (actual, shuffled_rows), (expected, baseline_shuffled_rows) = search(rows), search(
        rows, broadcast_bytes=0
    )

    assert len(actual) == 5 * 699
    assert_same_rows(actual, expected)
    # Without a broadcast, each row is shuffled to its tree three times: as a candidate, to find its own cell,
    # and to find the other cells within its search radius.
    assert shuffled_rows <= baseline_shuffled_rows - 3 * len(vectors)


def test_oversized_cells_without_query_rows_return_no_neighbours(search):
    assert (
        search([(row_id, "large", [float(row_id)], False) for row_id in range(150)])[0]
        == []
    )
