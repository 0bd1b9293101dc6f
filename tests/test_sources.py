import os

from pyspark.sql import functions as F

from quarry.sources import sinks, tables, tagged


def test_large_file_is_read_by_several_tasks(spark, scratch):
    folder = os.path.join(scratch, "large")
    os.makedirs(folder)
    with open(os.path.join(folder, "all.sgm"), "w", encoding="utf-8") as f:  # made-up records
        f.write("<!DOCTYPE x>\n" + "".join(f'<REUTERS NEWID="{i}">\n<BODY>é {"word " * (i % 90)}\n{i}</BODY>\n</REUTERS>\n'
                                          for i in range(3000)) + '<REUTERS NEWID="9999"><BODY>never ends')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20011")
    try:
        read = tagged.read_tagged_corpus(spark, folder)
        tasks, rows = read.rdd.getNumPartitions(), read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert tasks > 20 and sorted(r.newid for r in rows) == list(range(3000))
    assert all(r.body.endswith(f" {r.newid}") for r in rows)


def test_tagged_corpus_from_files(spark, scratch):
    folder = os.path.join(scratch, "wire", "sub")
    os.makedirs(folder, exist_ok=True)
    # Made-up records for the test.
    text = ('<!DOCTYPE x>\n<REUTERS NEWID="5"><TOPICS><D>grain</D><D>corn</D></TOPICS><PLACES></PLACES>\n'
            '<TITLE>Crop &amp; rain</TITLE><BODY>Café  yields\n rose.&#3;</BODY></REUTERS>\n'
            '<REUTERS NEWID="6"><TOPICS></TOPICS><TEXT>x</TEXT></REUTERS>\ntrailer')
    with open(os.path.join(folder, "a.sgm"), "w", encoding="utf-8") as f:
        f.write(text)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("<REUTERS NEWID=\"9\"></REUTERS>")
    rows = {r.newid: r for r in tagged.read_tagged_corpus(spark, os.path.join(scratch, "wire")).collect()}
    assert set(rows) == {5, 6}
    assert rows[5].topics == ["grain", "corn"] and rows[5].title == "Crop & rain"
    assert rows[5].body == "Café yields rose." and rows[6].body == "" and rows[6].title is None


def test_delimited_and_edge_list_round_trip(spark, scratch):
    path = os.path.join(scratch, "readings.txt")
    with open(path, "w") as f:
        f.write("Date;Time;Voltage\n1/2/2026;00:00:00;240.1\n1/2/2026;00:01:00;?\n")
    df = tables.read_delimited(spark, path)
    assert df.dtypes == [("Date", "string"), ("Time", "string"), ("Voltage", "string")]
    assert [r.Voltage for r in df.collect()] == ["240.1", "?"]
    edges = os.path.join(scratch, "edges.txt")
    with open(edges, "w") as f:
        f.write("# comment\nFromNodeId\tToNodeId\n1\t2\n1\t2\n3\t1\n")
    e = tables.read_edge_list(spark, edges)
    assert sorted((r.FromNodeId, r.ToNodeId) for r in e.collect()) == [(1, 2), (1, 2), (3, 1)]


def test_csv_text_and_matrix_sinks_round_trip(spark, scratch):
    df = spark.createDataFrame([(2, "b", [1.0, 2.5]), (1, "a", [3.0, 0.0])], "k long, v string, values array<double>")
    out = sinks.write_csv_report(df.select("k", "v"), os.path.join(scratch, "report"), order_by=["k"])
    back = spark.read.option("header", True).csv(out).collect()
    assert [(r.k, r.v) for r in back] == [("1", "a"), ("2", "b")]
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    lines = sinks.write_text_lines(df, os.path.join(scratch, "lines"), F.concat_ws(":", "k", "v"), order_by=["k"],
                                   single_file=True)
    assert [r.value for r in spark.read.text(lines).collect()] == ["1:a", "2:b"]
    m = sinks.write_matrix_text(df.withColumnRenamed("k", "row_key"), os.path.join(scratch, "matrix"), "row_key",
                                "values")
    assert [r.value for r in spark.read.text(m).collect()] == ["3.00 0.00", "1.00 2.50"]
