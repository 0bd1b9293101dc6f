import threading

import pytest
from conftest import assert_same_rows, data_dir

from quarry.plans import conn


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (conn.conn_load_typed, conn.LOAD_TYPED_SQL),
    (conn.conn_label_mapping, conn.LABEL_MAPPING_SQL),
    (conn.conn_label_distribution, conn.LABEL_DISTRIBUTION_SQL),
    (conn.conn_crosstab, conn.CROSSTAB_SQL),
    (conn.conn_crosstab_families, conn.CROSSTAB_FAMILIES_SQL),
    (conn.conn_distinct_values, conn.DISTINCT_VALUES_SQL),
    (conn.conn_constant_columns, conn.CONSTANT_COLUMNS_SQL),
    (conn.conn_attribute_ratio, conn.ATTRIBUTE_RATIO_SQL),
    (conn.conn_attribute_ratio_binary, conn.ATTRIBUTE_RATIO_BINARY_SQL),
    (conn.conn_select_features, conn.SELECT_FEATURES_SQL),
    (conn.conn_standardize, conn.STANDARDIZE_SQL),
    (conn.conn_cluster_profile, conn.CLUSTER_PROFILE_SQL),
    (conn.conn_route_clusters, conn.ROUTE_CLUSTERS_SQL),
    (conn.conn_ensemble_mean, conn.ENSEMBLE_MEAN_SQL),
    (conn.conn_ensemble_any, conn.ENSEMBLE_ANY_SQL),
    (conn.conn_detection_report, conn.DETECTION_REPORT_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_split_parts_are_exact_and_repeatable(spark):
    folder = data_dir("odd")
    a = conn.conn_split(spark, folder)
    rows = a.collect()
    n = len(rows)
    assert n == spark.read.parquet(f"{folder}/conn_train.parquet").count()
    share = sum(r.part == "validation" for r in rows) / n
    assert 0.19 <= share <= 0.21
    b = conn.split_parts(spark.read.parquet(f"{folder}/conn_train.parquet").repartition(7)).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, rows)) == sorted(key(r.asDict() and tuple([r.part] + [r[c] for c in a.columns[1:]]))
                                            for r in b)


def test_row_ids_unique_and_stable(spark):
    folder = data_dir("odd")
    first = conn.conn_add_row_id(spark, folder).collect()
    again = conn.conn_add_row_id(spark, folder).collect()
    assert len({r.row_id for r in first}) == len(first)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_small_routing_cases(spark):
    prof = spark.createDataFrame([("a", 13, 13, 26), ("b", 0, 25, 25), ("c", 26, 0, 26), ("d", 0, 26, 26)],
                                 "cluster string, attack long, normal long, total long")
    got = {r.cluster: (r.route, r.score) for r in conn.route_clusters(prof).collect()}
    assert got == {"a": ("model", None), "b": ("constant", 1.0), "c": ("constant", 1.0), "d": ("constant", 0.0)}


def _bar(rows):
    tp = sum(r.labels2 == "attack" and r.prediction == 1.0 for r in rows)
    fn = sum(r.labels2 == "attack" and r.prediction == 0.0 for r in rows)
    fp = sum(r.labels2 == "normal" and r.prediction == 1.0 for r in rows)
    tn = sum(r.labels2 == "normal" and r.prediction == 0.0 for r in rows)
    return tp / (tp + fn), fp / (fp + tn)


@pytest.mark.parametrize("job", [conn.conn_forest_classifier, conn.conn_cluster_then_classify,
                                 conn.conn_family_detectors, conn.conn_stacking])
def test_detectors_meet_the_bar(spark, job):
    folder = data_dir("sf0.01")
    rows = job(spark, folder).collect()
    n_test = spark.read.parquet(f"{folder}/conn_test.parquet").where("labels is not null").count()
    assert len(rows) == n_test
    dr, far = _bar(rows)
    assert dr >= 0.85 and far <= 0.25, (dr, far)


def test_constant_fields_are_dropped_from_both_tables(spark, scratch):
    out = f"{scratch}/constant-fields"
    found = {r.column_name for r in conn.conn_constant_columns(spark, data_dir("sf0.01"), out).collect()}
    assert "num_outbound_cmds" in found
    for name in ("train", "test"):
        source, kept = spark.read.parquet(f"{data_dir('sf0.01')}/conn_{name}.parquet"), spark.read.parquet(f"{out}/{name}")
        assert set(kept.columns) == set(source.columns) - found and kept.count() == source.count()
        assert kept.where("su_attempted = 2").count() == 0


def test_statistics_are_computed_once(spark, monkeypatch):
    seen, apply = [], conn.profile.apply_standardizer
    monkeypatch.setattr(conn.profile, "apply_standardizer", lambda df, stats, cols: seen.append(stats) or apply(df, stats, cols))
    conn.Prepared(spark, data_dir("sf0.001"))
    assert len(seen) == 3 and not any("Aggregate" in s._jdf.queryExecution().toString() for s in seen)


def test_forests_are_fitted_side_by_side(spark):
    both = threading.Barrier(2, timeout=30)

    def fit(item):
        both.wait()
        return item

    assert conn._fit_each(spark, fit, [1, 2]) == [1, 2]
