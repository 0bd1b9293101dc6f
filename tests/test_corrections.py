"""Cases with hand-written results: parsing, streams of folder tables, detector parts and model reports."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from quarry.functions.scalars import decode_entities, time_of_day
from quarry.operators.metrics import confusion_matrix, multiclass_metrics
from quarry.plans import conn, flower, meter
from quarry.sources.tagged import parse_articles, read_tagged_corpus


def test_entities_are_decoded_once(spark):
    cases = {"a &lt;b&gt; &amp;lt; &quot;c&apos;": "a <b> &lt; \"c'", "&#38;#60; &#60;": "&#60; <", "&#55296;": "&#55296;",
             "&#000000000233;&#8364;&#128512;": "é€😀", "&#1114112; &#99999999; & &x;": "&#1114112; &#99999999; & &x;",
             "": "", "&#0065;": "A", None: None}
    rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", decode_entities("c").alias("d")).collect()
    assert {r.c: r.d for r in rows} == cases


def test_unclosed_record_is_no_article(spark, tmp_path):
    text = ('<REUTERS NEWID="1"><BODY>one</BODY></REUTERS> <REUTERS NEWID="2"><BODY>two</BODY></REUTERS>'
            '<REUTERS NEWID="3"><BODY>never closed</BODY>')
    files = spark.createDataFrame([("a.sgm", text), ("b.sgm", "none"), ("c.sgm", None)], "file_name string, content string")
    assert [(r.newid, r.body) for r in parse_articles(files).orderBy("newid").collect()] == [(1, "one"), (2, "two")]
    (tmp_path / "a.sgm").write_text(text)
    assert sorted(r.newid for r in read_tagged_corpus(spark, str(tmp_path)).collect()) == [1, 2]


def test_time_of_day_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2026-03-08 02:30:00").cast("timestamp_ntz")
        assert spark.range(1).select(time_of_day(ts)).first()[0] == "02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_metrics_without_labelled_rows(spark):
    none = spark.createDataFrame([], "label string, prediction string")
    assert confusion_matrix(none, "label", "prediction").count() == 0
    assert multiclass_metrics(none, "label", "prediction").first().accuracy is None


def test_detectors_validate_on_the_split_of_the_delivered_rows(spark):
    folder = data_dir("sf0.001")
    ours = conn.Prepared(spark, folder).validation
    split = conn.conn_split(spark, folder).where("part = 'validation'")
    known = conn.with_labels(split, conn._families(spark, folder)).where("labels2 is not null")
    columns = ["labels", "duration", "src_bytes"]
    theirs = sorted((r.labels, float(r.duration), float(r.src_bytes or 0)) for r in known.select(*columns).collect())
    mine = ours.select("labels", "unscaled.duration", "unscaled.src_bytes").collect()
    assert sorted((r.labels, r.duration, r.src_bytes or 0.0) for r in mine) == theirs


@pytest.mark.parametrize("job", [flower.flower_naive_bayes, flower.flower_decision_tree, flower.flower_logistic_regression])
def test_reports_of_fitted_models(spark, tmp_path, job):
    out = str(tmp_path / "reports")
    rows = job(spark, data_dir("sf0.01"), out_dir=out).collect()
    report = spark.read.csv(f"{out}/metrics", header=True, inferSchema=True).first()
    assert report.accuracy == pytest.approx(sum(r.Species == r.prediction for r in rows) / len(rows))
    cells = spark.read.csv(f"{out}/confusion_matrix", header=True, inferSchema=True).collect()
    assert sum(r.n for r in cells) == len(rows)


def test_merging_again_adds_no_quarantined_row(spark, tmp_path):
    raw = spark.createDataFrame([(1, "x", "y"), (1, "x", "y"), (2, None, "y")], "meter_id long, Date string, Time string")
    raw = raw.select("*", *[F.lit("1").alias(m) for m in meter.ALL_MEASURES])
    for _ in range(2):
        meter.merge_readings(spark, raw, str(tmp_path / "curated"))
        assert spark.read.parquet(f"{tmp_path}/curated_quarantine").count() == 2
