"""The comparison of flower models, and the area under the curve for many groups at once."""

import random

import pytest
from conftest import data_dir

from quarry.operators import metrics as M
from quarry.plans import flower, flower_comparison


def pairwise_area(rows):
    """Share of (positive, negative) pairs in the right order, ties counting half."""
    pos, neg = [s for is_pos, s in rows if is_pos], [s for is_pos, s in rows if not is_pos]
    if not pos or not neg:
        return None
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_area_per_group_equals_pair_counts(spark):
    draw = random.Random(3)
    rows = [(draw.choice("abc"), draw.random() < 0.4, draw.randrange(9) / 8) for _ in range(400)]
    rows += [("only positives", True, 0.5), ("only positives", True, 0.7)]
    df = spark.createDataFrame(rows, "g string, pos boolean, s double")
    got = {r.g: r.auc for r in M.roc_auc_per_group(df, ["g"], "pos", "s").collect()}
    for group in {r[0] for r in rows}:
        assert got[group] == pytest.approx(pairwise_area([r[1:] for r in rows if r[0] == group]))


def test_all_models_on_the_same_rows(spark, scratch):
    folder, out = data_dir("sf0.01"), f"{scratch}/comparison"
    rows = {r.model: r for r in flower_comparison.flower_model_comparison(spark, folder, out).collect()}
    assert set(rows) == {"naive_bayes", "logistic_regression", "decision_tree", "forest_regressor"}
    held = flower.split(flower.complete_rows(spark.read.parquet(f"{folder}/flower_samples.parquet")))[1]
    assert {r.n_test for r in rows.values()} == {held.count()}
    assert rows["decision_tree"].accuracy >= 0.9 and rows["logistic_regression"].accuracy >= 0.6
    assert rows["forest_regressor"].rmse <= 0.4
    assert rows["forest_regressor"].accuracy is None and rows["forest_regressor"].auc is None

    scores = spark.read.parquet(f"{out}/scores").collect()
    for model in flower_comparison.CLASSIFIERS:
        own = [r for r in scores if r.model == model]
        assert rows[model].accuracy == pytest.approx(sum(r.Species == r.prediction for r in own) / len(own))
        assert rows[model].weighted_recall == pytest.approx(rows[model].accuracy)
        want = 0.0
        for species in {r.Species for r in own}:
            share = sum(r.Species == species for r in own) / len(own)
            want += share * pairwise_area([(r.Species == species, r.probabilities.get(species, 0.0)) for r in own])
        assert rows[model].auc == pytest.approx(want)
        assert spark.read.csv(f"{out}/{model}/confusion_matrix", header=True).count() >= 9
