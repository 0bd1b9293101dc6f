import os

import pytest
from conftest import assert_same_rows, data_dir

from quarry.plans import meter


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (meter.meter_min_max_count, meter.MIN_MAX_COUNT_SQL),
    (meter.meter_mean_stddev, meter.MEAN_STDDEV_SQL),
    (meter.meter_describe, meter.DESCRIBE_SQL),
    (meter.meter_min_max_normalize, meter.MIN_MAX_NORMALIZE_SQL),
    (meter.meter_fill_missing, meter.FILL_MISSING_SQL),
    (meter.meter_sum_by_date_time, meter.SUM_BY_DATE_TIME_SQL),
    (meter.meter_value_counts, meter.VALUE_COUNTS_SQL),
    (meter.meter_load_typed, meter.LOAD_TYPED_SQL),
    (meter.meter_upsert_readings, meter.UPSERT_READINGS_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_parsing_small_cases(spark):
    raw = spark.createDataFrame(
        [(1, "1/2/2026", "00:00:00", "1", "3", "?", "", "5", "0", "0"),
         (1, "31/2/2026", "00:01:00", "3", " 0.5", "n/a", "1,234", "-", "0", "0"),
         (1, "5/11/2025", "24:00:00", "?", "?", "?", "?", "?", "?", "?")],
        "meter_id long, Date string, Time string, Global_active_power string, Global_reactive_power string, "
        "Voltage string, Global_intensity string, Sub_metering_1 string, Sub_metering_2 string, "
        "Sub_metering_3 string")
    rows = meter.typed_readings(raw).collect()
    assert str(rows[0].reading_ts) == "2026-02-01 00:00:00"
    assert rows[1].reading_ts is None and rows[2].reading_ts is None
    assert rows[1].global_reactive_power == 0.5 and rows[1].global_intensity is None


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {(r.measure, r.p): r.value for r in meter.meter_quantiles_approx(spark, folder).collect()}
    values = meter.parsed_main(spark.read.parquet(f"{folder}/meter_readings.parquet")).toPandas()
    for m in meter.MAIN_MEASURES:
        col = values[m].dropna().sort_values().to_numpy()
        n = len(col)
        for p in meter.QUANTILE_PROBS:
            v = got[(m, p)]
            lo = (col < v).sum()
            hi = (col <= v).sum()
            assert v in set(col)
            assert lo - 0.005 * n <= p * n <= hi + 0.005 * n


def test_upsert_is_idempotent(spark, scratch):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/meter_readings.parquet")
    table = f"{scratch}/curated"
    first = meter.merge_readings(spark, raw, table).collect()
    pieces = raw.randomSplit([0.5, 0.5], seed=3)
    meter.merge_readings(spark, pieces[1], table)
    again = meter.merge_readings(spark, pieces[0], table).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)


def test_merge_rewrites_only_the_days_it_touches(spark, scratch):
    table = f"{scratch}/curated-days"
    fields = "meter_id long, Date string, Time string, " + ", ".join(f"{m} string" for m in meter.ALL_MEASURES)

    def merge(*readings):
        rows = [(meter_id, date, time, *[value] * 7) for meter_id, date, time, value in readings]
        return {(r.meter_id, str(r.reading_ts)): r.voltage
                for r in meter.merge_readings(spark, spark.createDataFrame(rows, fields), table).collect()}

    merge((1, "1/2/2007", "00:01:00", "1"), (1, "2/2/2007", "00:01:00", "2"))
    os.makedirs(f"{table}/version=000002/reading_day=2007-02-01")  # a merge that did not finish
    got = merge((1, "2/2/2007", "00:01:00", "5"), (2, "2/2/2007", "00:02:00", "6"))
    assert got == {(1, "2007-02-01 00:01:00"): 1.0, (1, "2007-02-02 00:01:00"): 5.0, (2, "2007-02-02 00:02:00"): 6.0}
    assert [d for d in os.listdir(f"{table}/version=000003") if "=" in d] == ["reading_day=2007-02-02"]
    assert merge((3, "no date", "00:01:00", "7")) == got
