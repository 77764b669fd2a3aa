"""Change feeds, histories and day repairs on small made-up tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from lakeferry.operators.changes import Feed, table_history
from lakeferry.plans import upkeep
from lakeferry.session import scratch_path
from lakeferry.sources.stores import CatalogStore

D = [datetime.date(2024, 1, k) for k in range(1, 9)]
TABLE = "id long, day date, value string"
FEED = "change_id long, op string, committed_at timestamp_ntz, " + TABLE
BASE = [(1, D[0], "a"), (2, D[0], "b"), (3, D[1], None), (4, D[2], "d"), (5, D[3], "e")]


def at(k):
    return datetime.datetime(2024, 2, 1, k)


CHANGES = [
    (10, "U", at(1), 1, D[0], "x"), (11, "U", at(2), 1, D[0], None),  # the later one counts
    (12, "D", at(3), 3, None, None), (13, "D", at(4), 9, None, None),  # nothing to delete
    (14, "I", at(5), 6, D[5], "f"), (15, "D", at(6), 6, None, None), (16, "I", at(7), 6, D[5], "g"),
    (17, "U", at(8), 4, D[4], "d"),  # moves to another day
    (18, "T", at(9), 5, None, None), (19, None, at(9), 5, None, None),  # set aside
    (20, "U", at(10), 2, D[0], "b"),  # changes nothing
]
AFTER = {(1, D[0], None), (2, D[0], "b"), (4, D[4], "d"), (5, D[3], "e"), (6, D[5], "g")}


@pytest.fixture
def store(spark):
    root = scratch_path(spark, "upkeep-test")
    return CatalogStore(spark, location=root, prefix=f"u{root[-12:]}_")


def files(store, table="t"):
    return {r[0] for r in store.read("s", table).select(F.input_file_name()).distinct().collect()}


@pytest.mark.parametrize("day_of", ["day", None])
def test_a_feed_in_any_order_and_number(spark, store, day_of):
    store.replace(spark.createDataFrame(BASE, TABLE), "s", "t", day_of=day_of)
    untouched = {f for f in files(store) if str(D[3]) in f}
    feed = Feed(spark.createDataFrame([*CHANGES[::-1], *CHANGES[3:]], FEED), "id")
    report = upkeep.apply_change_feed(store, "s", "t", feed)
    assert {tuple(r) for r in store.read("s", "t").collect()} == AFTER and store.count("s", "t") == len(AFTER)
    assert (report.changed, report.set_aside) == (4, 2)
    assert report.days == (5 if day_of else None) and untouched <= files(store)
    before = files(store)
    again = upkeep.apply_change_feed(store, "s", "t", feed)
    assert again.changed == 0 and files(store) == before


def test_history_of_every_row(spark):
    feed = Feed(spark.createDataFrame([*CHANGES[::-1], *CHANGES], FEED), "id")
    found = sorted(((r.id, r.value, r.change_id, r.valid_from, r.valid_to) for r in table_history(spark.createDataFrame(BASE, TABLE), feed).collect()), key=str)
    expected = [
        (1, "a", None, None, at(1)), (1, "x", 10, at(1), at(2)), (1, None, 11, at(2), None), (2, "b", None, None, at(10)), (2, "b", 20, at(10), None),
        (3, None, None, None, at(3)), (4, "d", None, None, at(8)), (4, "d", 17, at(8), None), (5, "e", None, None, None),
        (6, "f", 14, at(5), at(6)), (6, "g", 16, at(7), None),
    ]
    assert found == sorted(expected, key=str)


def test_history_of_a_key_with_most_changes(spark):
    """One key's versions are spread over all tasks and still follow each other."""
    rows = spark.range(500).select(F.col("id").alias("change_id"), F.lit("U").alias("op"), F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id)").alias("committed_at"),
                                   F.lit(7).cast("long").alias("id"), F.lit(D[0]).alias("day"), F.col("id").cast("string").alias("value"))
    found = table_history(spark.createDataFrame([], TABLE), Feed(rows, "id")).collect()
    starts = {r.change_id: r.valid_from for r in found}
    assert len(found) == 500 and all(r.valid_to == starts.get(r.change_id + 1) for r in found)


def test_only_damaged_days_are_repaired(spark, store):
    lake = [(1, D[0], "a"), (2, D[0], "b"), (3, D[1], "c"), (4, D[2], None), (4, D[2], None), (5, D[3], "e"), (8, None, "z")]
    held = [(1, D[0], "a"), (2, D[0], "b"), (3, D[1], "C"), (4, D[2], None), (5, D[3], "e"), (5, D[3], "e"), (6, D[4], "gone"), (8, None, "y")]
    fields = [(f.name, f.dataType, True) for f in spark.createDataFrame([], TABLE + ", migrated_at string, source_schema string").schema]
    store.create("s", "t", fields, day_of="day")
    store.append(spark.createDataFrame([(*r, "then", "own") for r in held], TABLE + ", migrated_at string, source_schema string"), "s", "t")
    intact = {f for f in files(store) if str(D[0]) in f}
    right = spark.createDataFrame(lake, TABLE)
    report = {tuple(r) for r in upkeep.repair_days(right, store, "s", "t", "now", "own").collect()}
    assert report == {(D[1], 1, 1, 1), (D[2], 2, 1, 2), (D[3], 1, 2, 1), (D[4], 0, 1, 0), (None, 1, 1, 1)}
    found = sorted((tuple(r) for r in store.read("s", "t").collect()), key=str)
    assert found == sorted([(*r, "then" if r[1] == D[0] else "now", "own") for r in lake], key=str)
    before = files(store)
    assert intact and intact <= before
    assert upkeep.repair_days(right, store, "s", "t", "later", "own").count() == 0 and files(store) == before


def test_values_that_change_places_are_noticed(spark):
    """Hashes pass over nulls, so ('x', null) and (null, 'x') need more than a hash of the values."""
    schema = "day date, a string, b string"
    one, other = (spark.createDataFrame([(D[0], *v)], schema) for v in (("x", None), (None, "x")))
    assert upkeep.damaged_days(one, other, "day").count() == 1 and upkeep.damaged_days(one, one, "day").count() == 0
