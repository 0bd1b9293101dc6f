"""Text that is hard to deliver in comma-separated files, and files that do not fit. All of it is made up."""

import pytest
from pyspark.sql import functions as F

from quarry.plans.delivered import field_report
from quarry.sources import sinks, tables

TEXTS = [None, "", " ", "  a ", "a,b", 'q"q', '"', '""', "\\", "a\\", '\\"', "a\nb", "a\rb", "a\r\nb", "\n", "#c", "\\N",
         "null", "é€😀", "\t", '","', '"\n"', "\ufeff", "\x00"]


@pytest.mark.parametrize("header", [True, False])
def test_every_text_survives(spark, scratch, header):
    rows = [(a, i, b) for i, a in enumerate(TEXTS) for b in TEXTS]
    df = spark.createDataFrame(rows, "a string, i int, b string")
    path = sinks.write_csv_exact(df, f"{scratch}/exact-{header}", header, rows_per_file=50)
    got = tables.read_csv_typed(spark, path, df.schema, header)
    key = lambda r: (r[1], r[2] is None, r[2] or "")
    assert sorted(map(tuple, got.collect()), key=key) == sorted(rows, key=key)


def test_family_of_files_keeps_their_names(spark, scratch):
    for name in ("X_One.csv", "Y + é 100%.csv"):
        sinks.write_csv_exact(spark.range(3).withColumn("t", F.lit("")), f"{scratch}/family/{name}", header=True)
    with open(f"{scratch}/family/single.csv", "w") as f:
        f.write('id,t\n7,\n')
    df = tables.read_file_family(spark, f"{scratch}/family/*", "id bigint, t string", "file")
    got = {r.file_name: (r.n_rows, r.n_nulls, r.n_empty) for r in field_report(df, F.col("file")).collect()}
    assert got == {"X_One.csv": (3, 0, 3), "Y + é 100%.csv": (3, 0, 3), "single.csv": (1, 1, 0)}


@pytest.mark.parametrize("text", ["id,t\nseven,a\n", "id,other\n7,a\n", "id,t\n7\n"])
def test_files_that_do_not_fit_stop_the_load(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception):
        tables.read_csv_typed(spark, str(tmp_path), "id bigint, t string", header=True).collect()
