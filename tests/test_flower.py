import pytest
from conftest import assert_same_rows, data_dir

from quarry.operators import metrics as M
from quarry.plans import flower


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (flower.flower_label_index, flower.LABEL_INDEX_SQL),
    (flower.flower_confusion_matrix, flower.CONFUSION_MATRIX_SQL),
    (flower.flower_per_label_metrics, flower.PER_LABEL_METRICS_SQL),
    (flower.flower_multiclass_metrics, flower.MULTICLASS_METRICS_SQL),
    (flower.flower_roc_auc, flower.ROC_AUC_SQL),
    (flower.flower_regression_metrics, flower.REGRESSION_METRICS_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def _accuracy(rows):
    return sum(r.Species == r.prediction for r in rows) / len(rows)


def _majority(spark, folder):
    counts = flower.label_index(spark.read.parquet(f"{folder}/flower_samples.parquet")).collect()
    return max(r.n_rows for r in counts) / sum(r.n_rows for r in counts)


@pytest.mark.parametrize("job,bar", [
    (flower.flower_logistic_regression, 0.6),
    (flower.flower_decision_tree, 0.9),
])
def test_classifiers_beat_bars(spark, job, bar):
    folder = data_dir("sf0.01")
    rows = job(spark, folder).collect()
    acc = _accuracy(rows)
    assert acc >= bar and acc > _majority(spark, folder)
    assert len({r.row_id for r in rows}) == len(rows)


def test_naive_bayes_equals_exact_multinomial_model(spark):
    import numpy as np
    folder = data_dir("sf0.01")
    df = flower.complete_rows(spark.read.parquet(f"{folder}/flower_samples.parquet"))
    train, test = (p.toPandas() for p in flower.split(df))
    x, y = train[flower.FEATURES].to_numpy(), train.Species.to_numpy()
    classes = sorted(set(y))
    scores = []
    for c in classes:
        s = x[y == c].sum(0) + 1.0
        scores.append(test[flower.FEATURES].to_numpy() @ np.log(s / s.sum()) + np.log((y == c).mean()))
    want = dict(zip(test.row_id, np.array(classes)[np.argmax(np.array(scores), 0)]))
    rows = flower.flower_naive_bayes(spark, folder).collect()
    agree = sum(want[r.row_id] == r.prediction for r in rows) / len(rows)
    assert agree >= 0.99
    assert _accuracy(rows) > _majority(spark, folder)


def test_split_is_repeatable_and_near_thirty_percent(spark):
    df = flower.complete_rows(spark.read.parquet(f"{data_dir('sf0.01')}/flower_samples.parquet"))
    a = {r.row_id for r in flower.split(df)[1].collect()}
    b = {r.row_id for r in flower.split(df.repartition(5))[1].collect()}
    assert a == b and 0.25 < len(a) / df.count() < 0.35


def test_forest_regressor_rmse(spark):
    rows = flower.flower_forest_regressor(spark, data_dir("sf0.01")).collect()
    rmse = (sum((r.prediction - r.label_index) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rmse <= 0.4


def test_grid_search(spark):
    rows = flower.flower_grid_search(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 6 and sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.cv_accuracy == max(r.cv_accuracy for r in rows)
    assert best.test_accuracy > _majority(spark, data_dir("sf0.01"))


def test_objective_history_decreases(spark):
    rows = flower.flower_objective_history(spark, data_dir("sf0.01")).orderBy("iteration").collect()
    assert len(rows) >= 2 and rows[-1].loss <= rows[0].loss


def test_detection_report_small_case(spark):
    rows = [(True, 0.9)] * 3 + [(True, 0.1)] + [(False, 0.8)] * 2 + [(False, 0.2)] * 4
    df = spark.createDataFrame(rows, "attack boolean, p double")
    r = M.detection_report(df, "attack", "p", 0.5).collect()[0]
    assert (r.tp, r.fn, r.fp, r.tn) == (3, 1, 2, 4)
    assert abs(r.accuracy - 0.7) < 1e-12 and abs(r.detection_rate - 0.75) < 1e-12
    assert abs(r.false_alarm_rate - 1 / 3) < 1e-12 and abs(r.f1 - 2 / 3) < 1e-12
    assert abs(r.balanced_accuracy - 17 / 24) < 1e-12
