"""Household meter jobs: typing raw minute readings, profiling and normalizing them.

The readings arrive as text exactly as delivered (with '?' outage markers and
malformed values). Every job parses them with the same lenient rule: a measure
is a plain decimal number after trimming white space, anything else is NULL,
and NULLs are skipped by the statistics rather than counted as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import parse_day_month_year_time, parse_decimal
from quarry.operators import profile
from quarry.session import checkpoint, materialize, new_output_dir
from quarry.sources.sinks import write_csv_report
from quarry.sources.tables import read_table

# The four main measures and all seven measures, as named in the raw table.
MAIN_MEASURES = ["Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity"]
ALL_MEASURES = MAIN_MEASURES + ["Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]
SUB_METERING = ["Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]
QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def typed_readings(raw: DataFrame) -> DataFrame:
    """Raw text readings to (meter_id, reading_ts, seven lower-case double measures)."""
    return raw.select(
        "meter_id",
        parse_day_month_year_time("Date", "Time").alias("reading_ts"),
        *[parse_decimal(m).alias(m.lower()) for m in ALL_MEASURES])


def parsed_main(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The four main measures parsed, under their source names, plus ``keep`` columns."""
    return raw.select(*(keep or []), *[parse_decimal(m).alias(m) for m in MAIN_MEASURES])


def meter_load_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings, written as Parquet for the later profiling jobs."""
    out_dir = out_dir or new_output_dir(spark, "meter_typed")
    return materialize(typed_readings(_readings(spark, data_dir)), out_dir)


def meter_min_max_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Minimum, maximum and count of present values of each main measure; CSV report."""
    result = profile.min_max_count(parsed_main(_readings(spark, data_dir)), MAIN_MEASURES)
    result = checkpoint(result.select("measure", "min_value", "max_value", "n_values"))
    write_csv_report(result, out_dir or new_output_dir(spark, "meter_min_max_count"), order_by=["measure"])
    return result


def meter_mean_stddev(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean and sample standard deviation of each main measure; CSV report."""
    result = checkpoint(profile.mean_stddev(parsed_main(_readings(spark, data_dir)), MAIN_MEASURES))
    write_csv_report(result, out_dir or new_output_dir(spark, "meter_mean_stddev"), order_by=["measure"])
    return result


def meter_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each main measure in one pass, as numbers."""
    return profile.describe_columns(parsed_main(_readings(spark, data_dir)), MAIN_MEASURES)


def meter_min_max_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reading's main measures rescaled to 0..1 by that measure's table-wide range.

    One aggregate pass finds all ranges; the one-row result is broadcast to the
    scan, so the readings are never shuffled. Output is one CSV dataset per
    measure, written in parallel.
    """
    out_dir = out_dir or new_output_dir(spark, "meter_normalized")
    parsed = parsed_main(_readings(spark, data_dir), keep=["meter_id", "Date", "Time"])
    scaled = profile.min_max_normalize(parsed, MAIN_MEASURES)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"),
                              F.col(f"{m}_min").alias("min_value"), F.col(f"{m}_max").alias("max_value"),
                              F.col(f"{m}_norm").alias("normalized")) for m in MAIN_MEASURES])
    result = materialize(scaled.select("meter_id", "Date", "Time", F.inline(rows)), f"{out_dir}/table")
    write_csv_report(result, f"{out_dir}/csv", single_file=False, partition_by=["measure"])
    return result


def meter_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed main measures with every missing or malformed value replaced by 0.0."""
    parsed = _readings(spark, data_dir).select(
        "meter_id", "Date", "Time", *[parse_decimal(m).alias(m.lower()) for m in MAIN_MEASURES])
    return parsed.fillna(0.0, subset=[m.lower() for m in MAIN_MEASURES])


def meter_sum_by_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and sums of the four main measures per raw (Date, Time)."""
    parsed = parsed_main(_readings(spark, data_dir), keep=["Date", "Time"])
    return profile.sum_by_keys(parsed, ["Date", "Time"], MAIN_MEASURES)


def meter_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the raw sub-metering texts, missing markers and NULL included."""
    return profile.value_counts(_readings(spark, data_dir), SUB_METERING)


def meter_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, 25%, 50%, 75% and 99% points of each main measure."""
    return profile.approx_quantiles(parsed_main(_readings(spark, data_dir)), MAIN_MEASURES, QUANTILE_PROBS,
                                    rel_error=0.0005)


def merge_readings(spark: SparkSession, raw: DataFrame, table_dir: str) -> DataFrame:
    """Upserts raw readings into the curated table kept under ``table_dir``.

    The curated table holds one typed row per (meter_id, reading_ts), in a folder per day.
    Each merge writes a numbered version that holds the touched days alone: their rows
    so far without the incoming keys, plus the incoming rows collapsed to one per key (the
    largest row by value, so copies collapse and the choice never depends on order). Other
    days are neither read nor written. Rows whose timestamp does not parse go to a
    quarantine table instead. Merging the same rows again yields an identical table.
    """
    typed = typed_readings(raw).where(F.col("reading_ts").isNotNull())
    key = ["meter_id", "reading_ts"]
    values = [m.lower() for m in ALL_MEASURES]
    incoming = typed.groupBy(*key).agg(F.max(F.struct(*values)).alias("v")).select(*key, "v.*")
    day = F.to_date("reading_ts")
    touched = {str(r.d) for r in typed.select(day.alias("d")).distinct().collect()}
    current = curated_readings(spark, table_dir, touched)
    merged = current.join(incoming.select(*key), key, "left_anti").unionByName(incoming).withColumn("reading_day", day)
    version = 1 + max([0, *(_version(p) for p in _paths(spark, f"{table_dir}/version=*"))])
    # By range, so that a day is written by few tasks and a large day still by several.
    merged.repartitionByRange("reading_day", "meter_id").write.partitionBy("reading_day").parquet(
        f"{table_dir}/version={version:06d}")
    bad = raw.where(parse_day_month_year_time("Date", "Time").isNull())
    held = f"{table_dir}_quarantine"
    if _paths(spark, held):
        bad = checkpoint(bad.subtract(spark.read.parquet(held)))  # by value, so merging again adds nothing
    bad.distinct().write.mode("append").parquet(held)
    return curated_readings(spark, table_dir)


def curated_readings(spark: SparkSession, table_dir: str, days: set[str] | None = None) -> DataFrame:
    """The curated table, or some of its ``days`` (as yyyy-mm-dd), as the last finished merge left it.

    Only the newest folder of each day is read. Merges that did not finish are ignored.
    """
    finished = {_version(p.rsplit("/", 1)[0]) for p in _paths(spark, f"{table_dir}/version=*/_SUCCESS")}
    newest: dict[str, str] = {}
    for path in sorted(_paths(spark, f"{table_dir}/version=*/reading_day=*"), key=lambda p: _version(p.rsplit("/", 1)[0])):
        day = path.rsplit("=", 1)[1]
        if _version(path.rsplit("/", 1)[0]) in finished and (days is None or day in days):
            newest[day] = path
    fields = "meter_id long, reading_ts timestamp_ntz, " + ", ".join(f"{m.lower()} double" for m in ALL_MEASURES)
    if not newest:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).parquet(*newest.values())


def _version(path: str) -> int:
    return int(path.rsplit("version=", 1)[1])


def _paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, in any file system that Spark can read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def meter_upsert_readings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merges all raw readings into a curated table keyed by meter and minute."""
    table_dir = table_dir or new_output_dir(spark, "meter_curated")
    return merge_readings(spark, _readings(spark, data_dir), table_dir)


# SQL (DuckDB) stating the expected results for the jobs whose result SQL can state exactly.
_DEC = "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?$') " \
       "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"


def _parsed_sql(keep: str = "") -> str:
    cols = ", ".join(f"{_DEC.format(c=m)} AS {m}" for m in MAIN_MEASURES)
    return f"SELECT {keep}{cols} FROM meter_readings"


MIN_MAX_COUNT_SQL = "WITH p AS (" + _parsed_sql() + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, min({m}) AS min_value, max({m}) AS max_value, count({m}) AS n_values FROM p"
    for m in MAIN_MEASURES)

MEAN_STDDEV_SQL = "WITH p AS (" + _parsed_sql() + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, avg({m}) AS mean_value, stddev_samp({m}) AS stddev_value FROM p"
    for m in MAIN_MEASURES)

DESCRIBE_SQL = "WITH p AS (" + _parsed_sql() + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count({m}) AS n_values, avg({m}) AS mean_value, stddev_samp({m}) AS stddev_value, "
    f"min({m}) AS min_value, max({m}) AS max_value FROM p" for m in MAIN_MEASURES)

MIN_MAX_NORMALIZE_SQL = "WITH p AS (" + _parsed_sql("meter_id, Date, Time, ") + "),\n" + \
    "s AS (SELECT " + ", ".join(f"min({m}) AS {m}_min, max({m}) AS {m}_max" for m in MAIN_MEASURES) + " FROM p)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT meter_id, Date, Time, '{m}' AS measure, {m} AS value, {m}_min AS min_value, {m}_max AS max_value, "
        f"CASE WHEN {m}_max <> {m}_min THEN ({m} - {m}_min) / ({m}_max - {m}_min) END AS normalized FROM p, s"
        for m in MAIN_MEASURES)

FILL_MISSING_SQL = "SELECT meter_id, Date, Time, " + ", ".join(
    f"coalesce({_DEC.format(c=m)}, 0.0) AS {m.lower()}" for m in MAIN_MEASURES) + " FROM meter_readings"

SUM_BY_DATE_TIME_SQL = "WITH p AS (" + _parsed_sql("Date, Time, ") + ")\nSELECT Date, Time, count(*) AS n_rows, " + \
    ", ".join(f"sum({m}) AS sum_{m.lower()}" for m in MAIN_MEASURES) + " FROM p GROUP BY Date, Time"

VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {m} AS value, count(*) AS n_rows FROM meter_readings GROUP BY {m}"
    for m in SUB_METERING)

_TS_SQL = ("CASE WHEN regexp_matches(Date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
           "AND regexp_matches(Time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') "
           "THEN try_strptime(Date || ' ' || Time, '%d/%m/%Y %H:%M:%S') END")

LOAD_TYPED_SQL = f"SELECT meter_id, {_TS_SQL} AS reading_ts, " + ", ".join(
    f"{_DEC.format(c=m)} AS {m.lower()}" for m in ALL_MEASURES) + " FROM meter_readings"

UPSERT_READINGS_SQL = "SELECT meter_id, reading_ts, " + ", ".join(
    f"max({m.lower()}) AS {m.lower()}" for m in ALL_MEASURES) + \
    f" FROM ({LOAD_TYPED_SQL}) t WHERE reading_ts IS NOT NULL GROUP BY meter_id, reading_ts"
