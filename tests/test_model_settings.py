"""Tests for the production hyperparameters that training jobs pass to MLlib."""

import pytest

from pitwall.models.learners import limit_forest_size
from pitwall.plans.training import season_model


@pytest.mark.parametrize(("job", "trees", "leaf_rows"), [(season_model, 400, 2)])
def test_random_forest_hyperparameters(spark, job, trees, leaf_rows):
    forest = job.LEARNERS["forest"].estimator()
    assert (
        forest.getNumTrees(),
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (trees, 30, leaf_rows)
    assert forest.getCacheNodeIds()
    limited_learners = limit_forest_size(job.LEARNERS, 9)
    assert (
        limited_learners["forest"].depth == 9
        and limited_learners["boosted"] == job.LEARNERS["boosted"]
    )
