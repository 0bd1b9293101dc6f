"""The classifier of attack families, and the fields it takes for categories."""

import pytest
from conftest import data_dir

from quarry.operators import models


def table(spark, scale, name):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")


def test_forests_remember_the_node_of_each_row(spark):
    forest = models.forest_classifier()
    assert forest.getCacheNodeIds() and (forest.getNumTrees(), forest.getMaxDepth()) == (500, 20)
