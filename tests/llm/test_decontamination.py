"""Benchmark texts planted in documents, unchanged and with other parameters. All texts are made up."""

from __future__ import annotations

import re

from conftest import data_dir

from quarry.llm.decontamination import contaminated, contaminated_documents, template

QUESTION = ("A train leaves the old station with 120 passengers and travels 45 km before Anna Smith and Bob meet; "
            "if 120 more people join Anna Smith, how many seats does Bob need?")
FILLER = "nothing of this sort is ever asked in a quiet little garden by the sea where the wind is still "


def test_template():
    words, slots = template("The man saw Anna Smith. He ran 3,5 km in 20 minutes")
    assert words == ["the", "man", "saw", "<name>", "he", "ran", "<number>", "<unit>", "in", "<number>", "<unit>"]
    assert slots == {3: "Anna Smith", 6: "3,5", 7: "km", 9: "20", 10: "minutes"}
    assert template(None) == ([], {})


def test_planted_questions(spark):
    other = QUESTION.replace("120", "77").replace("45", "9").replace("Anna Smith", "Eve").replace("km", "miles")
    broken = other.replace("77 more", "78 more")  # one number stood for one value, now for two
    texts = {1: FILLER + QUESTION + FILLER, 2: FILLER * 30 + other, 3: broken, 4: FILLER, 5: None, 6: "",
             7: "A train leaves the old station with 120 passengers", 8: FILLER + "short item here"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(1, texts[1], 2), (None, QUESTION, 3)],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, QUESTION), (11, None), (12, ""), (13, QUESTION)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in contaminated(docs, bench).collect()}
    assert set(got) == {(d, i) for d in (1, 2, None) for i in (10, 13)}
    assert got[1, 10] == 0 and got[2, 10] == 4
    assert contaminated(docs.limit(0), bench).count() == contaminated(docs, bench.limit(0)).count() == 0


def test_values_that_coincide_or_differ_once(spark):
    pears = ("Anna Smith has 3 apples and 5 pears in the basket and gives 3 apples to a friend "
             "before Anna Smith eats one of the pears")
    long = ("we count 7 red boats and 7 blue boats "
            "that lie in the harbour all through the long and quiet winter nights")
    texts = {1: pears.replace("3", "4").replace("5", "4"),  # two values became one
             2: "yesterday " + pears + " again",  # the first name is cut where the item begins
             3: pears.replace("gives 3", "gives 8"),  # one of two equal numbers differs
             4: long.replace("7 red", "8 red").replace("7 blue", "9 blue"),  # then an exact copy
             5: "said Old " + pears + " Then",
             6: pears.replace("has 3", "has 8").replace("gives 3", "gives 9")}  # equal numbers became two
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(1, pears), (2, long)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in contaminated(docs, bench).collect()}
    assert got == {(1, 1): 2, (2, 1): 0, (3, 1): 1, (4, 2): 0, (5, 1): 0}


def test_short_items_and_items_of_numbers(spark):
    items = {1: "Which river crosses Vienna?", 2: "Add 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17", 3: "Anna Berg 12"}
    texts = {i: f"{FILLER}{text} {FILLER}" for i, text in items.items()}
    texts |= {4: FILLER + "which river crosses", 5: FILLER + items[2].replace("10", "20"), 6: FILLER + "Anna Berg 13"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()} == {(1, 1), (2, 2), (3, 3)}


def test_real_tables(spark):
    def plain(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").collect()
    bench = [(b.item_id, plain(b.text)) for b in spark.read.parquet(f"{data_dir()}/benchmark.parquet").collect()]
    want = {(d.doc_id, i) for d in docs for i, text in bench if text in plain(d.text)}
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(spark, data_dir()).collect()}
    assert want and want <= got and len(got) <= len(want) + 2
