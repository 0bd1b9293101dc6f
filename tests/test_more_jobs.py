import numpy as np
from conftest import data_dir

from quarry.operators import profile, relational
from quarry.plans import conn, news


def test_pca_matches_numpy(spark):
    folder = data_dir("sf0.01")
    got = conn.conn_pca_projection(spark, folder).toPandas()
    z = conn.conn_standardize(spark, folder).where("dataset = 'train'").toPandas()
    x = z[conn.NUMERIC_USED].fillna(0.0).to_numpy()
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for c in range(2):
        i = int(np.argmax(np.abs(top[:, c])))
        if top[i, c] < 0:
            top[:, c] = -top[:, c]
    want = np.sort((x @ top)[:, 0])
    assert np.allclose(np.sort(got.pc1.to_numpy()), want, atol=1e-6)


def test_one_hot_uses_training_categories(spark):
    folder = data_dir("odd")
    out = conn.conn_one_hot(spark, folder)
    train = spark.read.parquet(f"{folder}/conn_train.parquet")
    services = {r.service for r in train.select("service").distinct().collect() if r.service is not None}
    assert {c for c in out.columns if c.startswith("service_")} == {f"service_{s}" for s in services}
    rows = out.where("dataset = 'train'").select(*[f"service_{s}" for s in services]).collect()
    assert all(sum(r) <= 1 for r in rows)


def test_kmeans_assigns_every_row(spark):
    folder = data_dir("sf0.001")
    rows = conn.conn_kmeans_clusters(spark, folder).collect()
    labelled = spark.read.parquet(f"{folder}/conn_train.parquet").where("labels is not null").count()
    labelled += spark.read.parquet(f"{folder}/conn_test.parquet").where("labels is not null").count()
    assert len(rows) == labelled and {r.cluster for r in rows} <= set(range(8))


def test_news_report_lists_outputs(spark):
    out = {r.output: r.n_rows for r in news.feedback_news_report(spark, data_dir("sf0.001")).collect()}
    assert set(out) >= {"word_count", "cooccurrence", "popularity_by_hour", "sentiment"}
    assert all(n > 0 for n in out.values())


def test_joined_scores_replace_older_ones(spark):
    base = spark.createDataFrame([(1, 0.1, "a"), (2, 0.2, "b"), (3, 0.3, "c")], "id long, score double, name string")
    scores = spark.createDataFrame([(1, 0.9), (3, 0.7), (4, 0.5)], "id long, score double")
    got = relational.join_scores(base, scores, "id")
    assert sorted((r.id, r.name, r.score) for r in got.collect()) == [(1, "a", 0.9), (3, "c", 0.7)]
    assert profile.row_count(base).collect()[0].n_rows == 3
