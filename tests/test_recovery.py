"""Results are unchanged when completed shuffle output is lost, as happens on executor failure."""

import pytest

from tests.support import assert_same_rows, executed_stages, losing_shuffle_output
from wardledger.queries import cleaning, faults, screening


@pytest.mark.parametrize(
    "query",
    [cleaning.build_master, screening.roc_curve, faults.weighted_sample],
    ids=lambda query: query.__name__,
)
def test_recomputed_stages_produce_same_rows(spark, awkward_dir, as_if_large, query):
    expected = query(spark, awkward_dir).toArrow()
    with executed_stages(spark) as stages, losing_shuffle_output(spark):
        assert_same_rows(query(spark, awkward_dir), expected)
    assert any(stage.attemptId() > 0 for stage in stages)
