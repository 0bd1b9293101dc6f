import os

import pytest
from conftest import assert_same_rows, data_dir

from quarry.plans import feedback


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (feedback.feedback_slices, feedback.FEEDBACK_SLICES_SQL),
    (feedback.feedback_popularity_by_hour, feedback.POPULARITY_BY_HOUR_SQL),
    (feedback.feedback_popularity_by_day, feedback.POPULARITY_BY_DAY_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_one_item_with_slice_values(spark):
    row = {"source_file": "Facebook_Economy.csv", "IDLink": 7, **{f"TS{i}": i for i in range(1, 145)}}
    df = spark.createDataFrame([row])
    hour = feedback.average_popularity(df, feedback.HOURLY).collect()[0]
    day = feedback.average_popularity(df, feedback.DAILY).collect()[0]
    assert (hour.platform, hour.topic, hour.avg_popularity) == ("Facebook", "Economy", 73.5)
    assert day.avg_popularity == 108.0


def test_lines_written_per_platform(spark, scratch):
    out = f"{scratch}/hourly"
    feedback.feedback_popularity_by_hour(spark, data_dir("sf0.001"), out_dir=out)
    platforms = sorted(p for p in os.listdir(out) if p.startswith("platform="))
    assert platforms == ["platform=Facebook", "platform=GooglePlus", "platform=LinkedIn"]
    lines = spark.read.text(f"{out}/{platforms[0]}").collect()
    assert all(r.value.startswith("ID") and ":" in r.value for r in lines)
