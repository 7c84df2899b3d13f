"""CSV reading and writing, typed ingest with quarantine, and the resumable run."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from table_folders import data_dir
from marketlens.plans import coverage, demand, geography, payments, reports
from marketlens.sources import csv as csv_io
from marketlens.sources import ingest
from marketlens.sources.tables import TABLE_NAMES, Marketplace

# Made-up review export: a message with a line break and commas, doubled
# quotes, an empty score, a leading-zero id and a short row.
REVIEWS_CSV = (
    'id,k,score,msg\n'
    'r1,o1,5,"line one\nline two, more, text"\n'
    'r2,o2,,"say ""hi"", ok"\n'
    'r3,007,"",x\n'
    'r4,o4\n'
)


def test_csv_reader_handles_quotes_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(REVIEWS_CSV)
    df = csv_io.read_csv_table(spark, path)
    assert all(t == "string" for _, t in df.dtypes)
    rows = {r.id: r for r in df.collect()}
    assert len(rows) == 4
    assert rows["r1"].msg == "line one\nline two, more, text"
    assert rows["r2"].msg == 'say "hi", ok' and rows["r2"].score is None
    assert rows["r3"].k == "007"
    assert rows["r4"].score is None and rows["r4"].msg is None


def test_csv_report_is_one_file_and_refuses_overwrite(spark, scratch):
    df = spark.createDataFrame([("a", 1), (None, 2)], "city string, n bigint")
    target = os.path.join(scratch, "report")
    csv_io.write_csv_report(df, target)
    assert len([f for f in os.listdir(target) if f.endswith(".csv")]) == 1
    with pytest.raises(AnalysisException):
        csv_io.write_csv_report(df, target)
    parts = os.path.join(scratch, "parts")
    csv_io.write_csv_report(df.repartition(2), parts, single_file=False)
    assert csv_io.read_csv_table(spark, parts).count() == 2


def test_export_round_trip(spark, scratch):
    folder = data_dir("odd")
    got = reports.export_report_csv(spark, folder, os.path.join(scratch, "export"))
    want = demand.city_category_demand(spark, folder).select(
        "customer_city", "product_category_name", F.col("line_count").cast("string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


# Per report job: the reports it writes, the query each must equal, and the column
# that its rows fall by, if any.
WRITTEN = [
    (reports.city_presence_report, {
        "customer_cities": (geography.top_customer_cities, "customer_city_count"),
        "seller_cities": (geography.top_seller_cities, "seller_city_count")}),
    (reports.category_demand_report, {
        "sold_category_count": (demand.sold_category_count, None),
        "top_cities_for_category": (demand.top_cities_for_category, "line_count"),
        "category_demand_in_city": (demand.category_demand_in_city, "line_count")}),
    (reports.city_seller_coverage_report, {
        "city_sellers_per_category": (coverage.city_sellers_per_category, "sellers_number"),
        "city_category_coverage": (coverage.city_category_coverage, "sellers_count"),
        "city_coverage_total": (coverage.city_coverage_total, None),
        "city_category_gaps": (coverage.city_category_gaps, None)}),
    (reports.payment_type_report, {
        "payment_type_popularity": (payments.payment_type_popularity, "count_of_orders")}),
]


@pytest.mark.parametrize("report,written", WRITTEN, ids=[r.__name__ for r, _ in WRITTEN])
def test_written_reports_equal_their_queries(spark, scratch, report, written):
    folder = data_dir("sf0.01")
    report(spark, folder, scratch)
    assert {f for f in os.listdir(scratch) if not f.startswith(".")} == set(written)
    for name, (query, falling) in written.items():
        got = csv_io.read_csv_table(spark, f"{scratch}/{name}")
        rows, want = got.collect(), query(spark, folder)
        assert len([f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".csv")]) == 1
        assert len(got.columns) == len(want.columns)
        texts = [tuple(None if v is None else str(v) for v in r) for r in want.collect()]
        assert sorted(map(tuple, rows), key=repr) == sorted(texts, key=repr)
        if falling:
            counts = [int(r[falling]) for r in rows]
            assert counts == sorted(counts, reverse=True)
    with pytest.raises(AnalysisException):
        report(spark, folder, scratch)


def test_written_reviews_are_the_best_of_all(spark, scratch):
    rows = reports.category_review_report(spark, data_dir("sf0.01"), scratch).collect()
    rows.sort(key=lambda r: (-r.review_score, -r.count_of_reviews, r.product_category_name))
    got = csv_io.read_csv_table(spark, f"{scratch}/category_review_scores")
    assert [tuple(r) for r in got.collect()] == [
        tuple(str(r[c]) for c in got.columns) for r in rows[:reports.REVIEW_REPORT_ROWS]]


def test_read_csv_export_of_every_table(spark, scratch):
    folder = data_dir("odd")
    for t in TABLE_NAMES:
        (spark.read.parquet(f"{folder}/{t}.parquet").coalesce(1).write
         .options(header="true", quote='"', escape='"', timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
                  ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
         .csv(f"{scratch}/{t}.csv"))
    counts = dict(csv_io.read_csv_tables(spark, scratch).collect())
    for t in TABLE_NAMES:
        assert counts[t] == spark.read.parquet(f"{folder}/{t}.parquet").count()
    m = csv_io.read_marketplace_csv(spark, scratch)
    assert all(dt == "string" for _, dt in m.reviews.dtypes)


def test_ingest_quarantines_bad_rows(spark, scratch):
    # Made-up text input: one good line, a line without its order id and a
    # line whose price is not a number.
    lines = spark.createDataFrame(
        [("o1", "1", "p1", "s1", "2022-01-01 00:00:00", "10.5", "1.0"),
         (None, "1", "p2", "s1", "2022-01-01 00:00:00", "3.0", "1.0"),
         ("o3", "1", "p3", "s2", "2022-01-01 00:00:00", "ten", "1.0")],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string")
    folder = data_dir("odd")
    frames = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in TABLE_NAMES}
    frames["order_lines"] = lines
    frames["merchants"] = frames["merchants"].limit(0)
    out = os.path.join(scratch, "ingest")
    for attempt in range(2):   # a rerun replaces the output, never duplicates it
        counts = {r.table_name: r for r in
                  ingest.ingest_marketplace_tables(spark, Marketplace(spark, frames=frames), out)
                  .collect()}
    r = counts["order_lines"]
    assert (r.rows_read, r.rows_written, r.rows_quarantined) == (3, 1, 2)
    assert all(c.rows_read == c.rows_written + c.rows_quarantined for c in counts.values())
    r = counts["merchants"]
    assert (r.rows_read, r.rows_written, r.rows_quarantined) == (0, 0, 0)
    typed = ingest.ingested_marketplace(spark, out).order_lines
    assert dict(typed.dtypes)["price"] == "double" and typed.count() == 1
    attempt = ingest.latest_attempt(spark, out)
    rules = sorted(r.failed_rule for r in spark.read.parquet(f"{attempt}/quarantine/order_lines")
                   .collect())
    assert rules == ["not double: price", "null order_id"]
    assert ingest.ingested_marketplace(spark, out).purchases.count() == frames["purchases"].count()


def test_csv_export_ingests_to_the_same_reports(spark, scratch):
    folder = data_dir("odd")
    for t in TABLE_NAMES:
        (spark.read.parquet(f"{folder}/{t}.parquet").coalesce(1).write
         .options(header="true", quote='"', escape='"', timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
                  ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
         .csv(f"{scratch}/csv/{t}.csv"))
    text = csv_io.read_marketplace_csv(spark, f"{scratch}/csv")
    counts = ingest.ingest_marketplace_tables(spark, text, f"{scratch}/typed").collect()
    typed = ingest.ingested_marketplace(spark, f"{scratch}/typed")
    assert dict(typed.order_lines.dtypes)["price"] == "double"
    assert dict(typed.purchases.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    parquet = Marketplace(spark, folder)
    for t in TABLE_NAMES:
        kept = typed.table(t).count()
        assert kept + {c.table_name: c.rows_quarantined for c in counts}[t] == \
            parquet.table(t).count()
    for query in (demand.city_category_demand, payments.payment_type_popularity,
                  coverage.city_sellers_per_category):
        got = sorted(map(tuple, query(spark, typed).collect()), key=repr)
        want = sorted(map(tuple, query(spark, parquet).collect()), key=repr)
        assert got == want


def test_tables_in_plain_folders(spark, scratch):
    folder = data_dir("sf0.001")
    for t in TABLE_NAMES:
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{scratch}/plain/{t}")
    plain = Marketplace(spark, f"{scratch}/plain")
    assert plain.path("buyers").endswith("/plain/buyers")
    got = sorted(map(tuple, demand.city_category_demand(spark, plain).collect()), key=repr)
    want = sorted(map(tuple, demand.city_category_demand(spark, folder).collect()), key=repr)
    assert got == want
