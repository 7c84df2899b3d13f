"""Streaming counts equal their batch queries, including after a stop and restart.

The streamed table is split into several files; the first run sees only some
of them (as if the feed stopped), the second run, on the same checkpoint,
sees all.  The final result must equal the batch query over the whole table:
nothing lost, nothing counted twice.
"""

import os
import shutil
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from marketlens.plans import demand, payments, reviews
from marketlens.sources.tables import TABLE_NAMES, Marketplace
from marketlens.streaming import queries as sq, sinks


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def split_feed(spark, folder, table, scratch, parts=4):
    """Copy the tables to ``scratch``, writing ``table`` as ``parts`` files that keep
    the arrival order, and return (bundle, staging folder, feed folder, part files)."""
    staged = f"{scratch}/staged"
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    (rows.withColumn("_arrival", F.monotonically_increasing_id())
     .repartitionByRange(parts, "_arrival").sortWithinPartitions("_arrival")
     .drop("_arrival").write.parquet(staged))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    feed = f"{scratch}/tables/{table}.parquet"
    os.makedirs(feed)
    for t in TABLE_NAMES:
        if t != table:
            shutil.copy(f"{folder}/{t}.parquet", f"{scratch}/tables/{t}.parquet")
    return Marketplace(spark, f"{scratch}/tables"), staged, feed, files


def feed_files(staged, feed, files):
    for f in files:
        shutil.copy(f"{staged}/{f}", f"{feed}/{f}")


CASES = [
    ("order_lines", sq.streaming_city_category_demand, demand.city_category_demand),
    ("payments", sq.streaming_payment_type_counts, payments.payment_type_popularity),
    ("reviews", sq.streaming_category_review_scores, reviews.category_review_scores),
]


@pytest.mark.parametrize("table,streaming,batch", CASES, ids=[c[1].__name__ for c in CASES])
def test_restart_neither_loses_nor_double_counts(spark, scratch, table, streaming, batch):
    m, staged, feed, files = split_feed(spark, data_dir("odd"), table, scratch)
    out = f"{scratch}/out"
    feed_files(staged, feed, files[:2])
    first = streaming(spark, m, out, files_per_batch=1)
    assert first.count() > 0
    feed_files(staged, feed, files[2:])
    final = streaming(spark, Marketplace(spark, f"{scratch}/tables"), out, files_per_batch=1)
    assert bag(final) == bag(batch(spark, Marketplace(spark, f"{scratch}/tables")))


def test_order_dedup_sink_exactly_once(spark, scratch):
    m, staged, feed, files = split_feed(spark, data_dir("odd"), "purchases", scratch)
    out = f"{scratch}/out"
    feed_files(staged, feed, files[:2])
    sq.streaming_order_dedup_sink(spark, m, out, files_per_batch=1)
    feed_files(staged, feed, files[2:])
    sink = sq.streaming_order_dedup_sink(spark, Marketplace(spark, f"{scratch}/tables"), out, 1)
    whole = spark.read.parquet(f"{data_dir('odd')}/purchases.parquet").where("order_id is not null")
    assert sink.count() == sink.select("order_id").distinct().count()
    assert bag(sink) == bag(whole.dropDuplicates(["order_id"]))


def test_daily_order_counts_of_old_and_reversed_files(spark, scratch):
    # The odd copy isn't in arrival order; its files come dated in reverse, the last 30 days back.
    m, staged, feed, files = split_feed(spark, data_dir("odd"), "purchases", scratch)
    now = time.time()
    for age, name in zip((0, 1, 2, 30), files):
        os.utime(f"{staged}/{name}", (now - age * 86_400,) * 2)
    out = f"{scratch}/out"
    for some in (files[:1], files[1:]):
        for name in some:
            shutil.copy2(f"{staged}/{name}", f"{feed}/{name}")
        got = sq.streaming_daily_order_counts(spark, Marketplace(spark, f"{scratch}/tables"), out, 1)
    whole = spark.read.parquet(f"{data_dir('odd')}/purchases.parquet").where("order_id is not null")
    want = whole.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count_distinct("order_id").alias("orders"))
    assert bag(got) == bag(want)


def test_late_rows_count(spark, scratch):
    # Made-up feed: a day-1 order arrives after a day-61 order, a copy arrives later still.
    rows = [("a", "2022-01-01 10:00:00"), ("b", "2022-03-02 09:00:00"),
            ("c", "2022-01-01 23:00:00"), ("a", "2022-01-01 10:00:00")]
    os.makedirs(f"{scratch}/tables/purchases.parquet")
    for i, (oid, ts) in enumerate(rows):
        (spark.createDataFrame([(oid, "x", ts)], "order_id string, customer_id string, ts string")
         .select("order_id", "customer_id",
                 F.to_timestamp_ntz("ts").alias("order_purchase_timestamp"))
         .coalesce(1).write.parquet(f"{scratch}/part{i}"))
        part = next(f for f in os.listdir(f"{scratch}/part{i}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch}/part{i}/{part}", f"{scratch}/tables/purchases.parquet/{i:03d}.parquet")
    got = sq.streaming_daily_order_counts(spark, Marketplace(spark, f"{scratch}/tables"),
                                          f"{scratch}/out", files_per_batch=1)
    assert sorted((str(d), n) for d, n in got.collect()) == [("2022-01-01", 2), ("2022-03-02", 1)]


def test_compacted_changelog_reads_the_same(spark, scratch):
    m, staged, feed, files = split_feed(spark, data_dir("odd"), "payments", scratch)
    out = f"{scratch}/out"
    feed_files(staged, feed, files[:2])
    first = sq.streaming_payment_type_counts(spark, m, out, files_per_batch=1, compact=True)
    assert first.count() > 0
    assert os.path.isdir(f"{out}/snapshots/_committed")
    feed_files(staged, feed, files[2:])
    tables = Marketplace(spark, f"{scratch}/tables")
    final = sq.streaming_payment_type_counts(spark, tables, out, files_per_batch=1, compact=True)
    assert bag(final) == bag(payments.payment_type_popularity(spark, tables))
    again = sq.streaming_payment_type_counts(spark, tables, out, files_per_batch=1)
    assert bag(again) == bag(final)


def test_stream_from_plain_table_folders(spark, scratch):
    folder = data_dir("sf0.001")
    for t in TABLE_NAMES:
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{scratch}/plain/{t}")
    plain = Marketplace(spark, f"{scratch}/plain")
    got = sq.streaming_payment_type_counts(spark, plain, f"{scratch}/out")
    assert bag(got) == bag(payments.payment_type_popularity(spark, folder))


def test_only_the_latest_attempt_of_a_batch_counts(spark, scratch):
    # A made-up batch that was written twice, as after a stop, with other cities the second time.
    schema = "city string, n bigint"
    for batch, attempt, rows in ((0, "1-a", [("x", 1), ("y", 1)]), (1, "2-a", [("old", 5)]),
                                 (1, "3-a", [("x", 4)]), (1, "4-unrecorded", [("x", 9)])):
        spark.createDataFrame(rows, schema).write.parquet(
            f"{scratch}/changelog/batch_id={batch}/attempt={attempt}")
        if "unrecorded" not in attempt:
            spark.createDataFrame([(batch, attempt)], sinks.LANDED_RECORD).write.json(
                f"{scratch}/changelog_landed/{batch}-{attempt}")
    layout = ["city"], ["n"], schema
    assert dict(sinks.latest_rows(spark, scratch, *layout).collect()) == {"x": 4, "y": 1}
    assert sinks.compact_changelog(spark, scratch, *layout) == 1
    assert dict(sinks.latest_rows(spark, scratch, *layout).collect()) == {"x": 4, "y": 1}


def test_a_batch_joins_a_stored_side_without_shuffling_it(spark):
    rows = [(f"o{i % 50}" if i % 7 else None, i) for i in range(300)]
    side = spark.createDataFrame(rows, "order_id string, value int")
    batch = spark.createDataFrame([("o1", 1), ("o2", 2), (None, 3)], "order_id string, line int")
    expected = bag(batch.join(side, "order_id"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with sinks.stored_by_key(side, "order_id") as stored:
            joined = batch.join(stored, "order_id")
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1
            assert bag(joined) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("marketlens_")]
