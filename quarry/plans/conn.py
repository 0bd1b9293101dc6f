"""Network connection jobs: typed loading, label maps, profiling, feature choice, detectors.

Records carry 41 features and a label; ``attack_types`` maps each label to
its family. Training statistics (means, deviations, ratios, encodings) are
fitted on the fitting part of the training records only and reused for the
validation part and the test records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from quarry.functions.scalars import binarize_label
from quarry.operators import features as FE
from quarry.operators import linalg as L
from quarry.operators import metrics as M
from quarry.operators import profile
from quarry.operators.forests import Forest, fit_forest
from quarry.operators.relational import global_row_number
from quarry.session import checkpoint, materialize, new_output_dir
from quarry.sources.sinks import write_csv_report
from quarry.sources.tables import read_table

# The 42 fields of a record, in file order, then the difficulty level.
FIELDS = ["duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land", "wrong_fragment",
          "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised", "root_shell", "su_attempted",
          "num_root", "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds", "is_host_login",
          "is_guest_login", "count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate",
          "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
          "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
          "dst_host_srv_diff_host_rate", "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
          "dst_host_srv_rerror_rate", "labels"]
NOMINAL = ["protocol_type", "service", "flag"]
BINARY = ["land", "logged_in", "root_shell", "su_attempted", "is_host_login", "is_guest_login"]
NUMERIC = [c for c in FIELDS if c not in NOMINAL + BINARY + ["labels"]]
NUMERIC_USED = [c for c in NUMERIC if c != "num_outbound_cmds"]
FAMILY_GROUPS = {"dos": ["DoS"], "probe": ["Probe"], "r2l_u2r": ["R2L", "U2R"]}
SPLIT_SEED = 100
VALIDATION_SHARE = 0.2
SPLIT_CELLS = 10_000
KMEANS_K = 8
MIN_CLUSTER_SIZE = 25
TEST_THRESHOLD = 0.01
FOREST_TREES = 500
FOREST_DEPTH = 20
FITS_AT_ONCE = 3


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_train")


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_test")


def _families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-to-family table; it is a fixed 40-row lookup, so it is broadcast."""
    return F.broadcast(read_table(spark, data_dir, "attack_types").select(
        F.col("label").alias("__label"), F.col("family").alias("labels5")))


def with_labels(df: DataFrame, families: DataFrame) -> DataFrame:
    """Adds labels2 ('normal' for labels starting with 'normal', else 'attack') and labels5 (family)."""
    out = df.join(families, F.col("labels") == F.col("__label"), "left").drop("__label")
    return out.withColumn("labels2", binarize_label("labels"))


def repair(df: DataFrame) -> DataFrame:
    """su_attempted 2 is an out-of-domain code; read it as 0."""
    return df.withColumn("su_attempted", F.when(F.col("su_attempted") == 2, F.lit(0)).otherwise(F.col("su_attempted")))


def typed(df: DataFrame) -> DataFrame:
    """The first 42 fields; binary and numeric fields as doubles."""
    return df.select(*[F.col(c).cast("double").alias(c) if c in BINARY + NUMERIC else F.col(c) for c in FIELDS])


def conn_load_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed training and test records under the fixed schema, written for the later steps."""
    both = typed(_train(spark, data_dir)).select(F.lit("train").alias("dataset"), "*").unionByName(
        typed(_test(spark, data_dir)).select(F.lit("test").alias("dataset"), "*"))
    return materialize(both, out_dir or new_output_dir(spark, "conn_typed"))


def label_index_map(train: DataFrame) -> dict[str, float]:
    """0.0 for the more frequent of normal/attack in training rows (ties: attack), 1.0 for the other."""
    counts = {r.labels2: r.n for r in train.where(F.col("labels2").isNotNull()).groupBy("labels2")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    a, n = counts.get("attack", 0), counts.get("normal", 0)
    return {"attack": 0.0, "normal": 1.0} if a >= n else {"normal": 0.0, "attack": 1.0}


def conn_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class and family labels of every record; the index map is fitted on training rows."""
    fam = _families(spark, data_dir)
    train = with_labels(_train(spark, data_dir), fam)
    test = with_labels(_test(spark, data_dir), fam)
    idx = label_index_map(train)
    index = F.when(F.col("labels2") == "attack", F.lit(idx["attack"])).when(F.col("labels2") == "normal",
                                                                           F.lit(idx["normal"]))
    cols = ["labels", "labels2", "labels5"]
    return train.select(F.lit("train").alias("dataset"), *cols, index.alias("labels2_index")).unionByName(
        test.select(F.lit("test").alias("dataset"), *cols, index.alias("labels2_index")))


def conn_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per two-class label and per family, for training and test records."""
    fam = _families(spark, data_dir)
    parts = []
    for name, df in (("train", _train(spark, data_dir)), ("test", _test(spark, data_dir))):
        lab = with_labels(df, fam)
        pairs = F.array(F.struct(F.lit("labels2").alias("level"), F.col("labels2").alias("value")),
                        F.struct(F.lit("labels5").alias("level"), F.col("labels5").alias("value")))
        parts.append(lab.select(F.lit(name).alias("dataset"), F.inline(pairs)))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("dataset", "level", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def conn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and normal counts per value of the nominal fields and two suspect numeric fields."""
    lab = with_labels(_train(spark, data_dir), _families(spark, data_dir)).where(F.col("labels2").isNotNull())
    cols = NOMINAL + ["su_attempted", "num_outbound_cmds"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    long = lab.select("labels2", F.inline(pairs))
    return long.groupBy("column_name", "value").agg(F.count_if(F.col("labels2") == "attack").alias("attack"),
                                                    F.count_if(F.col("labels2") == "normal").alias("normal"))


def conn_crosstab_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per nominal value and family (families of the lookup table plus NULL), zeros included."""
    fam = _families(spark, data_dir)
    lab = with_labels(_train(spark, data_dir), fam)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NOMINAL])
    counts = lab.select("labels5", F.inline(pairs)).groupBy("column_name", "value", "labels5").agg(
        F.count(F.lit(1)).alias("n"))
    families = [r.f for r in read_table(spark, data_dir, "attack_types").select(F.col("family").alias("f"))
                .distinct().collect()] + [None]
    values = counts.select("column_name", "value").distinct()
    grid = values.select("column_name", "value", F.explode(F.array(*[F.lit(f).cast("string") for f in families]))
                         .alias("family"))
    c = counts.select(F.col("column_name").alias("c_col"), F.col("value").alias("c_value"),
                      F.col("labels5").alias("c_family"), F.col("n").alias("c_n"))
    cond = [F.col("column_name") == F.col("c_col"), F.col("value").eqNullSafe(F.col("c_value")),
            F.col("family").eqNullSafe(F.col("c_family"))]
    return grid.join(c, cond, "left").select("column_name", "value", "family",
                                             F.coalesce(F.col("c_n"), F.lit(0)).alias("n"))


def conn_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (NULL counted) of each nominal field in training and test records."""
    parts = [profile.distinct_count(df, NOMINAL).select(F.lit(name).alias("dataset"), "column_name", "n_distinct")
             for name, df in (("train", _train(spark, data_dir)), ("test", _test(spark, data_dir)))]
    return parts[0].unionByName(parts[1])


def constant_columns(train: DataFrame) -> DataFrame:
    """(column_name, value) of binary and numeric fields with one non-null training value."""
    cols = BINARY + NUMERIC
    stats = train.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in cols],
                      *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in cols]).collect()[0]
    rows = [(c, stats[f"{c}__lo"]) for c in cols if stats[f"{c}__lo"] == stats[f"{c}__hi"]]
    return train.sparkSession.createDataFrame(rows, "column_name string, value double")


def conn_constant_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Binary and numeric fields holding a single training value after the su_attempted repair.

    The repaired training and test records without these fields are written to ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "conn_constant_columns")
    train = repair(_train(spark, data_dir))
    found = constant_columns(train)
    names = [r.column_name for r in found.collect()]
    train.drop(*names).write.parquet(f"{out}/train")
    repair(_test(spark, data_dir)).drop(*names).write.parquet(f"{out}/test")
    return found


def _ratio_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(repair(_train(spark, data_dir)), _families(spark, data_dir))


def conn_attribute_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields ranked by largest family mean over overall mean, on training records."""
    df = _ratio_input(spark, data_dir)
    num = df.select("labels5", *[F.col(c).cast("double") for c in NUMERIC_USED])
    return FE.rank_ratios(FE.attribute_ratio(num, NUMERIC_USED, "labels5"))


def conn_attribute_ratio_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary fields ranked by the largest ones/zeros ratio over families."""
    df = _ratio_input(spark, data_dir)
    binary = df.select("labels5", *[F.col(c).cast("double") for c in BINARY])
    return FE.rank_ratios(FE.attribute_ratio_binary(binary, BINARY, "labels5"))


def conn_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields kept at each cut-off 0.01, 0.05, 0.1 and 1.5."""
    ratios = conn_attribute_ratio(spark, data_dir)
    rows = [(cut, c) for cut in (0.01, 0.05, 0.1, 1.5) for c in FE.select_features(ratios, cut)]
    return spark.createDataFrame(rows, "min_ar double, column_name string")


def split_parts(df: DataFrame, seed: int = SPLIT_SEED, share: float = VALIDATION_SHARE) -> DataFrame:
    """Adds part 'train' or 'validation' by a seeded hash of each row; equal rows share a part.

    The hashes fall into ``SPLIT_CELLS`` cells. Counting the rows of each cell shows
    up to which cell they make up ``share`` of the table, which keeps to the share in
    small tables too. No row is sorted or moved.
    """
    cell = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(SPLIT_CELLS))
    counts = sorted((r.cell, r["count"]) for r in df.groupBy(cell.alias("cell")).count().collect())
    wanted, cut, taken = share * sum(n for _, n in counts), 0, 0
    for at, n in counts:
        if taken + n / 2 > wanted:
            break
        cut, taken = at + 1, taken + n
    return df.withColumn("part", F.when(cell < cut, "validation").otherwise("train"))


def conn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records split 80/20 into a training and a validation part, repeatably."""
    train = _train(spark, data_dir)
    return split_parts(train).select("part", *train.columns)


def conn_add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable unique id over both tables: the row's position in a seeded hash order."""
    both = _train(spark, data_dir).select(F.lit("train").alias("dataset"), "*").unionByName(
        _test(spark, data_dir).select(F.lit("test").alias("dataset"), "*"))
    cols = list(both.columns)
    order = [F.xxhash64(*[F.col(c) for c in cols]).asc()] + [F.col(c).asc_nulls_first() for c in cols]
    ranked = global_row_number(both, [], order, "row_id", start=0)
    return ranked.select("dataset", "row_id", *[c for c in cols if c != "dataset"])


def conn_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields standardized with training means and sample deviations, for both tables."""
    train, test = typed(_train(spark, data_dir)), typed(_test(spark, data_dir))
    stats = profile.fit_standardizer(train, NUMERIC_USED)
    parts = [profile.apply_standardizer(df.select("labels", *NUMERIC_USED), stats, NUMERIC_USED)
             .select(F.lit(name).alias("dataset"), "labels", *NUMERIC_USED)
             for name, df in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


def conn_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 columns per nominal category seen in training records, for training and test records."""
    train, test = _train(spark, data_dir), _test(spark, data_dir)
    cats = {c: sorted(r[0] for r in train.select(c).where(F.col(c).isNotNull()).distinct().collect())
            for c in NOMINAL}
    parts = []
    for name, df in (("train", train), ("test", test)):
        out = df.select(F.lit(name).alias("dataset"), "labels", *NOMINAL)
        for c in NOMINAL:
            out = FE.one_hot(out, c, cats[c])
        parts.append(out.drop(*NOMINAL))
    return parts[0].unionByName(parts[1])


def conn_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized training records projected on their two leading principal components."""
    train = typed(_train(spark, data_dir))
    stats = profile.fit_standardizer(train, NUMERIC_USED)
    z = profile.apply_standardizer(train.select("labels", *NUMERIC_USED), stats, NUMERIC_USED)
    rows = z.select("labels", F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in NUMERIC_USED]).alias("features"))
    rows = checkpoint(rows)
    basis = L.leading_components(rows, len(NUMERIC_USED), 2)
    proj = L.project_rows(rows, basis)
    return proj.select("labels", F.col("proj")[0].alias("pc1"), F.col("proj")[1].alias("pc2"))


# ---- detectors -----------------------------------------------------------------------------------------------------

class Prepared:
    """Fitting, validation and test records with labels, standardized numeric fields and ratios."""

    def __init__(self, spark: SparkSession, data_dir: str):
        fam = _families(spark, data_dir)
        parts = checkpoint(split_parts(_train(spark, data_dir)))  # as delivered, so the parts are those of conn_split

        def labelled(df: DataFrame) -> DataFrame:
            return with_labels(repair(typed(df)), fam).where(F.col("labels2").isNotNull())

        test = labelled(_test(spark, data_dir))
        fit = checkpoint(labelled(parts.where(F.col("part") == "train").drop("part")))
        self.fit_raw = fit
        stats = checkpoint(profile.fit_standardizer(fit, NUMERIC_USED))  # read for each of the three tables
        self.ratios = FE.attribute_ratio(fit.select("labels5", *NUMERIC_USED), NUMERIC_USED, "labels5")
        self.ratios = checkpoint(self.ratios)

        def prep(df: DataFrame) -> DataFrame:
            unscaled = F.struct(*[F.col(c) for c in NUMERIC_USED])
            z = profile.apply_standardizer(df.withColumn("unscaled", unscaled), stats, NUMERIC_USED)
            return z.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in NUMERIC_USED else F.col(c)
                              for c in z.columns]).withColumn("is_attack", (F.col("labels2") == "attack")
                                                              .cast("double"))

        self.fit = checkpoint(prep(fit))
        self.validation = checkpoint(prep(labelled(parts.where(F.col("part") == "validation").drop("part"))))
        self.test = checkpoint(prep(test.withColumn("__test_pos", F.monotonically_increasing_id())))
        self.spark = spark


def _fit_forest(df: DataFrame, features: list[str], num_trees: int, max_depth: int) -> Forest:
    return fit_forest(df, features, "is_attack", num_trees, max_depth)


def _fit_each(spark: SparkSession, fit: Callable, items: Iterable) -> list:
    """A forest for each item, a few at a time: while one waits for its last tasks, others use the idle cores."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), items, chunksize=1)


def _attack_prob(model: Forest) -> Column:
    return model.probabilities()[1]


def _ratios_within(df: DataFrame, min_ar: float) -> list[str]:
    """Fields whose attribute ratio over the unscaled values of these rows is at least ``min_ar``."""
    r = FE.attribute_ratio(df.select("labels5", "unscaled.*"), NUMERIC_USED, "labels5")
    return FE.select_features(r, min_ar)


def _report(scored: DataFrame, e: float, path: str) -> DataFrame:
    rep = M.detection_report(scored.withColumn("__a", F.col("labels2") == "attack"), "__a", "prob", e)
    write_csv_report(rep, path)
    return rep


def forest_scores(p: Prepared, num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH) -> tuple:
    feats = FE.select_features(p.ratios, 0.05)
    model = _fit_forest(p.fit, feats, num_trees, max_depth)
    return model, feats


def conn_forest_classifier(spark: SparkSession, data_dir: str, num_trees: int = FOREST_TREES,
                           max_depth: int = FOREST_DEPTH, out_dir: str | None = None) -> DataFrame:
    """One forest of attack against normal on the standardized fields with ratio >= 0.05."""
    out_dir = out_dir or new_output_dir(spark, "conn_forest")
    p = Prepared(spark, data_dir)
    model, _ = forest_scores(p, num_trees, max_depth)
    model.save(spark, f"{out_dir}/model")
    scored = p.test.select("labels", "labels2", _attack_prob(model).alias("prob"))
    scored = scored.withColumn("prediction", (F.col("prob") >= TEST_THRESHOLD).cast("double"))
    scored = materialize(scored, f"{out_dir}/scores")
    _report(scored, TEST_THRESHOLD, f"{out_dir}/report")
    return scored


def kmeans_model(p: Prepared, k: int = KMEANS_K, seed: int = 5):
    feats = FE.select_features(p.ratios, 0.1)
    km = KMeans(k=k, initSteps=25, maxIter=100, seed=seed, featuresCol="kfeatures", predictionCol="cluster")
    return Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="kfeatures"), km]).fit(p.fit)


def conn_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster id of every fitting, validation and test record (8 clusters on ratio >= 0.1 fields)."""
    p = Prepared(spark, data_dir)
    model = kmeans_model(p)
    parts = [model.transform(df).select(F.lit(name).alias("dataset"), "labels", "labels2", "cluster")
             for name, df in (("train", p.fit), ("validation", p.validation), ("test", p.test))]
    return reduce(DataFrame.unionByName, parts)


def cluster_profile(df: DataFrame, cluster: str) -> DataFrame:
    """Attack, normal and total counts per cluster (NULL labels left out)."""
    lab = df.where(F.col("labels2").isNotNull())
    return lab.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count_if(F.col("labels2") == "attack").alias("attack"),
        F.count_if(F.col("labels2") == "normal").alias("normal")).withColumn("total", F.col("attack") + F.col("normal"))


def route_clusters(prof: DataFrame, min_size: int = MIN_CLUSTER_SIZE) -> DataFrame:
    """'model' for a mixed cluster above min_size; otherwise a constant attack score."""
    mixed = (F.col("total") > min_size) & (F.col("attack") > 0) & (F.col("normal") > 0)
    score = F.when(mixed, F.lit(None).cast("double")).when((F.col("total") <= min_size) | (F.col("normal") == 0),
                                                           F.lit(1.0)).otherwise(F.lit(0.0))
    return prof.select("cluster", "total", F.when(mixed, "model").otherwise("constant").alias("route"),
                       score.alias("score"))


def conn_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack, normal and total counts per service (service stands in for a cluster id)."""
    lab = with_labels(_train(spark, data_dir), _families(spark, data_dir))
    return cluster_profile(lab, "service").select("cluster", "attack", "normal", "total")


def conn_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-or-constant routing per service (service stands in for a cluster id)."""
    lab = with_labels(_train(spark, data_dir), _families(spark, data_dir))
    return route_clusters(cluster_profile(lab, "service"))


def cluster_then_classify_scores(p: Prepared, num_trees: int, max_depth: int, model_dir: str,
                                 targets: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Scores each target table by its cluster's forest or constant; every row exactly once."""
    km = kmeans_model(p)
    km.write().save(f"{model_dir}/kmeans")
    fit = checkpoint(km.transform(p.fit).drop("kfeatures"))
    routes = route_clusters(cluster_profile(fit, "cluster")).collect()

    def fit_cluster(cluster: int) -> Forest:
        rows = fit.where(F.col("cluster") == cluster)
        feats = _ratios_within(rows, 0.05) or NUMERIC_USED
        m = _fit_forest(rows, feats, num_trees, max_depth)
        m.save(p.spark, f"{model_dir}/cluster={cluster}")
        return m

    mixed = [r.cluster for r in routes if r.route == "model"]
    models_by_cluster = dict(zip(mixed, _fit_each(p.spark, fit_cluster, mixed)))
    constants = {r.cluster: r.score for r in routes if r.route != "model"}
    out = {}
    for name, df in targets.items():
        clustered = km.transform(df).drop("kfeatures")
        parts = []
        for c, m in models_by_cluster.items():
            parts.append(clustered.where(F.col("cluster") == c).withColumn("prob", _attack_prob(m)))
        known = list(models_by_cluster) + list(constants)
        const_map = F.create_map(*[x for c, s in constants.items() for x in (F.lit(c), F.lit(s))]) if constants \
            else None
        rest = clustered.where(~F.col("cluster").isin(list(models_by_cluster)) if models_by_cluster else F.lit(True))
        prob = F.coalesce(F.try_element_at(const_map, F.col("cluster")), F.lit(1.0)) if const_map is not None \
            else F.lit(1.0)
        parts.append(rest.withColumn("prob", F.when(F.col("cluster").isin(known), prob).otherwise(F.lit(1.0))))
        out[name] = reduce(DataFrame.unionByName, parts)
    return out


def conn_cluster_then_classify(spark: SparkSession, data_dir: str, num_trees: int = FOREST_TREES,
                               max_depth: int = FOREST_DEPTH, out_dir: str | None = None) -> DataFrame:
    """The whole detection job: clusters, a forest per mixed cluster, constants elsewhere, a report."""
    out_dir = out_dir or new_output_dir(spark, "conn_cluster_then_classify")
    p = Prepared(spark, data_dir)
    scored = cluster_then_classify_scores(p, num_trees, max_depth, f"{out_dir}/models", {"test": p.test})["test"]
    scored = scored.select("labels", "labels2", "prob", (F.col("prob") >= TEST_THRESHOLD).cast("double")
                           .alias("prediction"))
    scored = materialize(scored, f"{out_dir}/scores")
    _report(scored, TEST_THRESHOLD, f"{out_dir}/report")
    return scored


def family_scores(p: Prepared, num_trees: int, max_depth: int, targets: dict[str, DataFrame],
                  report_dir: str | None = None) -> dict[str, DataFrame]:
    """One forest per family group on its rows and normal rows; every target row gets all three."""
    out = {name: df for name, df in targets.items()}

    def fit_group(fams: list[str]) -> Forest:
        rows = p.fit.where(F.col("labels5").isin(fams) | (F.col("labels2") == "normal"))
        return _fit_forest(rows, _ratios_within(rows, 0.05) or NUMERIC_USED, num_trees, max_depth)

    models = _fit_each(p.spark, fit_group, FAMILY_GROUPS.values())
    for (group, fams), m in zip(FAMILY_GROUPS.items(), models):
        if report_dir:
            own = p.test.where(F.col("labels5").isin(fams) | (F.col("labels2") == "normal"))
            _report(own.withColumn("prob", _attack_prob(m)), 0.5, f"{report_dir}/{group}")
        for name in out:
            out[name] = out[name].withColumn(f"prob_{group}", _attack_prob(m))
    return out


def conn_family_detectors(spark: SparkSession, data_dir: str, num_trees: int = FOREST_TREES,
                          max_depth: int = FOREST_DEPTH, out_dir: str | None = None) -> DataFrame:
    """Three family detectors scoring every test record; flagged when any probability >= 0.01."""
    out_dir = out_dir or new_output_dir(spark, "conn_family_detectors")
    p = Prepared(spark, data_dir)
    scored = family_scores(p, num_trees, max_depth, {"test": p.test}, f"{out_dir}/reports")["test"]
    probs = [f"prob_{g}" for g in FAMILY_GROUPS]
    flagged = reduce(lambda a, b: a | b, [F.col(c) >= TEST_THRESHOLD for c in probs])
    return materialize(scored.select("labels", "labels2", *probs, flagged.cast("double").alias("prediction")),
                       f"{out_dir}/scores")


def conn_stacking(spark: SparkSession, data_dir: str, num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
                  out_dir: str | None = None) -> DataFrame:
    """A second forest on hard base predictions plus strong fields, fitted on the validation part."""
    out_dir = out_dir or new_output_dir(spark, "conn_stacking")
    p = Prepared(spark, data_dir)
    targets = {"validation": p.validation, "test": p.test}
    ctc = cluster_then_classify_scores(p, num_trees, max_depth, f"{out_dir}/models", targets)
    # Base predictions are the base jobs' own predictions (probability >= 0.01), the
    # same rule for the validation rows the stacker learns from and the test rows.
    thresholds = {"validation": (TEST_THRESHOLD, TEST_THRESHOLD), "test": (TEST_THRESHOLD, TEST_THRESHOLD)}
    bases = {}
    for name in targets:
        e_ctc, _ = thresholds[name]
        bases[name] = ctc[name].withColumn("pred_ctc", (F.col("prob") >= e_ctc).cast("double")).drop("prob", "cluster")
    fam = family_scores(p, num_trees, max_depth, bases)
    probs = [f"prob_{g}" for g in FAMILY_GROUPS]
    stacked = {}
    for name in targets:
        _, e_fam = thresholds[name]
        hard = [(F.col(f"prob_{g}") >= e_fam).cast("double").alias(f"pred_{g}") for g in FAMILY_GROUPS]
        stacked[name] = checkpoint(fam[name].select("*", *hard).drop(*probs))
    strong = FE.select_features(p.ratios, 1.5)
    feats = ["pred_ctc"] + [f"pred_{g}" for g in FAMILY_GROUPS] + strong
    model = _fit_forest(stacked["validation"], feats, num_trees, max_depth)
    scored = stacked["test"].select("labels", "labels2", _attack_prob(model).alias("prob"))
    scored = scored.withColumn("prediction", (F.col("prob") >= TEST_THRESHOLD).cast("double"))
    return materialize(scored, f"{out_dir}/scores")


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name, df in (("train", _train(spark, data_dir)), ("test", _test(spark, data_dir))):
        parts.append(df.select(F.lit(name).alias("dataset"), binarize_label("labels").alias("labels2"),
                               F.col("serror_rate").alias("p1"), F.col("rerror_rate").alias("p2"),
                               F.col("dst_host_diff_srv_rate").alias("p3")))
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("labels2").isNotNull() & F.col("p1").isNotNull() & F.col("p2").isNotNull()
                      & F.col("p3").isNotNull())


def conn_ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of three stand-in probabilities, flagged at 0.05 (training) or 0.005 (test)."""
    df = _stand_in(spark, data_dir)
    mean = (F.col("p1") + F.col("p2") + F.col("p3")) / 3
    e = F.when(F.col("dataset") == "train", F.lit(0.05)).otherwise(F.lit(0.005))
    return df.select("dataset", "labels2", mean.alias("mean_prob"), (mean >= e).cast("double").alias("prediction"))


def conn_ensemble_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stand-in detectors flagged at 0.05 (training) or 0.01 (test); positive if any flags."""
    df = _stand_in(spark, data_dir)
    e = F.when(F.col("dataset") == "train", F.lit(0.05)).otherwise(F.lit(0.01))
    preds = [(F.col(f"p{i}") >= e).cast("int").alias(f"pred{i}") for i in (1, 2, 3)]
    out = df.select("dataset", "labels2", *preds)
    return out.withColumn("prediction", F.col("pred1").bitwiseOR(F.col("pred2")).bitwiseOR(F.col("pred3")))


def conn_detection_report(spark: SparkSession, data_dir: str, e: float = 0.5) -> DataFrame:
    """Detection report of the stand-in probability serror_rate at threshold e."""
    df = _test(spark, data_dir).select(binarize_label("labels").alias("labels2"), F.col("serror_rate").alias("prob"))
    df = df.where(F.col("labels2").isNotNull() & F.col("prob").isNotNull())
    return M.detection_report(df.withColumn("a", F.col("labels2") == "attack"), "a", "prob", e)


# SQL (DuckDB) stating the expected results.
_LABELS_SQL = """
WITH tr AS (SELECT t.*, a.family AS labels5,
              CASE WHEN labels IS NULL THEN NULL WHEN starts_with(labels, 'normal') THEN 'normal' ELSE 'attack' END
              AS labels2
            FROM conn_train t LEFT JOIN attack_types a ON t.labels = a.label),
te AS (SELECT t.*, a.family AS labels5,
              CASE WHEN labels IS NULL THEN NULL WHEN starts_with(labels, 'normal') THEN 'normal' ELSE 'attack' END
              AS labels2
            FROM conn_test t LEFT JOIN attack_types a ON t.labels = a.label)
"""

LABEL_MAPPING_SQL = _LABELS_SQL + """,
freq AS (SELECT count(*) FILTER (WHERE labels2 = 'attack') AS a, count(*) FILTER (WHERE labels2 = 'normal') AS n
         FROM tr),
both_ AS (SELECT 'train' AS dataset, labels, labels2, labels5 FROM tr
          UNION ALL SELECT 'test', labels, labels2, labels5 FROM te)
SELECT dataset, labels, labels2, labels5,
  CASE WHEN labels2 IS NULL THEN NULL
       WHEN (labels2 = 'attack') = (a >= n) THEN 0.0 ELSE 1.0 END AS labels2_index
FROM both_, freq
"""

LABEL_DISTRIBUTION_SQL = _LABELS_SQL + """
SELECT dataset, level, value, count(*) AS n_rows FROM (
  SELECT 'train' AS dataset, 'labels2' AS level, labels2 AS value FROM tr
  UNION ALL SELECT 'train', 'labels5', labels5 FROM tr
  UNION ALL SELECT 'test', 'labels2', labels2 FROM te
  UNION ALL SELECT 'test', 'labels5', labels5 FROM te) GROUP BY ALL
"""

CROSSTAB_SQL = _LABELS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) FILTER (WHERE labels2 = 'attack') AS attack,"
    f" count(*) FILTER (WHERE labels2 = 'normal') AS normal FROM tr WHERE labels2 IS NOT NULL GROUP BY {c}"
    for c in NOMINAL + ["su_attempted", "num_outbound_cmds"])

CROSSTAB_FAMILIES_SQL = _LABELS_SQL + """,
fams AS (SELECT DISTINCT family FROM attack_types UNION ALL SELECT NULL),
vals AS (""" + " UNION ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM tr" for c in NOMINAL) + """),
cnt AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, labels5, count(*) AS n FROM tr GROUP BY {c}, labels5"
    for c in NOMINAL) + """)
SELECT v.column_name, v.value, f.family, coalesce(c.n, 0) AS n
FROM vals v CROSS JOIN fams f LEFT JOIN cnt c ON c.column_name = v.column_name
  AND c.value IS NOT DISTINCT FROM v.value AND c.labels5 IS NOT DISTINCT FROM f.family
"""

DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, count(*) AS n_distinct FROM (SELECT DISTINCT {c} FROM {t})"
    for d, t in (("train", "conn_train"), ("test", "conn_test")) for c in NOMINAL)

_REPAIRED_SQL = _LABELS_SQL.replace("SELECT t.*, a.family", "SELECT t.* REPLACE (CASE WHEN su_attempted = 2 THEN 0 "
                                    "ELSE su_attempted END AS su_attempted), a.family", 1)

CONSTANT_COLUMNS_SQL = _REPAIRED_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS value FROM tr "
    f"HAVING min({c}) IS NOT DISTINCT FROM max({c})" for c in BINARY + NUMERIC)

ATTRIBUTE_RATIO_SQL = _REPAIRED_SQL + """,
r AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, coalesce(CASE WHEN (SELECT avg({c}) FROM tr) <> 0 THEN "
    f"(SELECT max(m) FROM (SELECT avg({c}) AS m FROM tr GROUP BY labels5)) / (SELECT avg({c}) FROM tr) END, 0.0)"
    f" AS ratio" for c in NUMERIC_USED) + """)
SELECT column_name, ratio, CAST(row_number() OVER (ORDER BY ratio DESC, column_name) AS INTEGER) AS rank FROM r
"""

ATTRIBUTE_RATIO_BINARY_SQL = _REPAIRED_SQL + """,
r AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, max(CASE WHEN count({c}) - sum({c}) = 0 THEN 1000.0 "
    f"ELSE sum({c}) / (count({c}) - sum({c})) END) OVER () AS ratio FROM tr GROUP BY labels5 QUALIFY "
    f"row_number() OVER () = 1" for c in BINARY) + """)
SELECT column_name, ratio, CAST(row_number() OVER (ORDER BY ratio DESC, column_name) AS INTEGER) AS rank FROM r
"""

SELECT_FEATURES_SQL = ATTRIBUTE_RATIO_SQL.replace(
    "SELECT column_name, ratio, CAST(row_number() OVER (ORDER BY ratio DESC, column_name) AS INTEGER) AS rank FROM r",
    "SELECT CAST(c.min_ar AS DOUBLE) AS min_ar, r.column_name FROM r JOIN (VALUES (0.01), (0.05), (0.1), (1.5)) c(min_ar) "
    "ON r.ratio >= c.min_ar AND r.ratio > 0")

STANDARDIZE_SQL = """
WITH s AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in NUMERIC_USED) + """
           FROM conn_train),
b AS (SELECT 'train' AS dataset, * FROM conn_train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM conn_test)
SELECT dataset, labels, """ + ", ".join(
    f"CASE WHEN s_{c} <> 0 THEN ({c} - m_{c}) / s_{c} END AS {c}" for c in NUMERIC_USED) + " FROM b, s"

CLUSTER_PROFILE_SQL = _LABELS_SQL + """
SELECT service AS cluster, count(*) FILTER (WHERE labels2 = 'attack') AS attack,
  count(*) FILTER (WHERE labels2 = 'normal') AS normal, count(*) AS total
FROM tr WHERE labels2 IS NOT NULL GROUP BY service
"""

ROUTE_CLUSTERS_SQL = _LABELS_SQL + """,
p AS (SELECT service AS cluster, count(*) FILTER (WHERE labels2 = 'attack') AS attack,
        count(*) FILTER (WHERE labels2 = 'normal') AS normal, count(*) AS total
      FROM tr WHERE labels2 IS NOT NULL GROUP BY service)
SELECT cluster, total, CASE WHEN total > 25 AND attack > 0 AND normal > 0 THEN 'model' ELSE 'constant' END AS route,
  CASE WHEN total > 25 AND attack > 0 AND normal > 0 THEN NULL WHEN total <= 25 OR normal = 0 THEN 1.0 ELSE 0.0 END
  AS score
FROM p
"""

_STAND_IN_SQL = """
WITH b AS (
  SELECT 'train' AS dataset, labels, serror_rate AS p1, rerror_rate AS p2, dst_host_diff_srv_rate AS p3 FROM conn_train
  UNION ALL SELECT 'test', labels, serror_rate, rerror_rate, dst_host_diff_srv_rate FROM conn_test),
s AS (SELECT dataset, CASE WHEN starts_with(labels, 'normal') THEN 'normal' ELSE 'attack' END AS labels2, p1, p2, p3
      FROM b WHERE labels IS NOT NULL AND p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL)
"""

ENSEMBLE_MEAN_SQL = _STAND_IN_SQL + """
SELECT dataset, labels2, (p1 + p2 + p3) / 3 AS mean_prob,
  CASE WHEN (p1 + p2 + p3) / 3 >= CASE WHEN dataset = 'train' THEN 0.05 ELSE 0.005 END THEN 1.0 ELSE 0.0 END
  AS prediction
FROM s
"""

ENSEMBLE_ANY_SQL = _STAND_IN_SQL + """,
f AS (SELECT dataset, labels2, CASE WHEN dataset = 'train' THEN 0.05 ELSE 0.01 END AS e, p1, p2, p3 FROM s)
SELECT dataset, labels2, CAST(p1 >= e AS INTEGER) AS pred1, CAST(p2 >= e AS INTEGER) AS pred2,
  CAST(p3 >= e AS INTEGER) AS pred3, CAST(p1 >= e OR p2 >= e OR p3 >= e AS INTEGER) AS prediction
FROM f
"""

DETECTION_REPORT_SQL = """
WITH s AS (SELECT starts_with(labels, 'normal') = false AS a, serror_rate >= 0.5 AS f FROM conn_test
           WHERE labels IS NOT NULL AND serror_rate IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE a AND f) AS tp, count(*) FILTER (WHERE NOT a AND f) AS fp,
        count(*) FILTER (WHERE NOT a AND NOT f) AS tn, count(*) FILTER (WHERE a AND NOT f) AS fn FROM s)
SELECT tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS false_alarm_rate,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS detection_rate,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
  (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END + 1 - CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END) / 2
  AS balanced_accuracy
FROM c
"""

LOAD_TYPED_SQL = ("SELECT 'train' AS dataset, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" if c in BINARY + NUMERIC else c for c in FIELDS) + " FROM conn_train\nUNION ALL\n"
    "SELECT 'test', " + ", ".join(f"CAST({c} AS DOUBLE)" if c in BINARY + NUMERIC else c for c in FIELDS)
    + " FROM conn_test")
