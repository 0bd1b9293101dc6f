import pytest
from conftest import data_dir

from quarry.plans import conn, feedback, flower, meter, news

BANNED = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython")


@pytest.mark.parametrize("job", [
    meter.meter_sum_by_date_time, meter.meter_fill_missing, meter.meter_describe, news.news_word_count_by_time,
    news.news_word_cooccurrence_tokens, news.news_top_words_per_topic, feedback.feedback_slices,
    
    flower.flower_confusion_matrix, conn.conn_crosstab_families,
    conn.conn_standardize, conn.conn_ensemble_any,
])
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan]


def test_scan_prunes_columns(spark):
    df = meter.meter_sum_by_date_time(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Sub_metering" not in plan and "meter_id" not in plan
