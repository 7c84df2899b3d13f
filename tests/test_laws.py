"""Relations that must hold between queries, on clean and messy tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from marketlens.plans import coverage, demand, geography
from marketlens.sources.tables import TABLE_NAMES, Marketplace

SCALES = ["sf0.01", "odd"]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_order_count_laws(spark, scale):
    folder = data_dir(scale)
    tagged = geography.customer_order_counts(spark, folder)
    per = geography.customers_by_order_count(spark, folder)
    total = per.agg(F.sum(F.col("orders_count") * F.col("persons"))).collect()[0][0]
    assert total == tagged.count()
    assert tagged.where("orders_count < 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_demand_sum_equals_categorised_lines(spark, scale):
    folder = data_dir(scale)
    facts = demand.order_line_facts(spark, folder)
    total = demand.city_category_demand(spark, folder).agg(F.sum("line_count")).collect()[0][0]
    assert total == facts.where(F.col("product_category_name").isNotNull()).count()


@pytest.mark.parametrize("scale", SCALES)
def test_all_city_queries_restrict_to_the_single_city_ones(spark, scale):
    folder = data_dir(scale)
    city = "vila serena"
    every = coverage.all_city_sellers_per_category(spark, folder).where(F.col("seller_city") == city)
    one = coverage.city_sellers_per_category(spark, folder, city)
    assert bag(every.select("product_category_name", "seller_city", "sellers_number")) == bag(one)
    gaps = coverage.all_city_category_gaps(spark, folder).where(F.col("seller_city") == city)
    assert bag(gaps.select("product_category_name")) == bag(
        coverage.city_category_gaps(spark, folder, city))
    totals = coverage.all_city_coverage_totals(spark, folder).where(F.col("seller_city") == city)
    assert bag(totals) == bag(coverage.city_coverage_total(spark, folder, city))


@pytest.mark.parametrize("scale", SCALES)
def test_coverage_and_gaps_partition_sold_categories(spark, scale):
    folder = data_dir(scale)
    city = "vila serena"
    covered = {r[0] for r in coverage.city_category_coverage(spark, folder, city).collect()
               if r[0] is not None}
    gaps = {r[0] for r in coverage.city_category_gaps(spark, folder, city).collect()}
    sold = {r[0] for r in demand.sold_categories(spark, folder).collect() if r[0] is not None}
    assert covered | gaps == sold and not covered & gaps
    pairs = coverage.city_coverage_total(spark, folder, city).collect()[0].seller_category_pairs
    assert pairs == coverage.city_seller_assortment(spark, folder, city).count()


@pytest.mark.parametrize("scale", SCALES)
def test_estimates_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = coverage.all_city_sellers_per_category(spark, folder)
    approx = coverage.approx_sellers_per_category_city(spark, folder)
    keys = ["seller_city", "product_category_name"]
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys]).collect()
    assert len(joined) == exact.count() == approx.count()
    assert all(abs(r.sellers_estimate - r.sellers_number) <= 0.05 * r.sellers_number
               for r in joined)
    persons = geography.approx_distinct_persons_per_city(spark, folder)
    m = Marketplace(spark, folder)
    exact_persons = dict(
        m.buyers.join(m.purchases, "customer_id").groupBy("customer_city")
        .agg(F.count_distinct("customer_unique_id")).collect())
    for city, estimate in persons.collect():
        want = exact_persons[city]
        assert abs(estimate - want) <= 0.05 * want and (want > 0 or estimate == 0)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    scattered = Marketplace(spark, frames={
        t: spark.read.parquet(f"{folder}/{t}.parquet").repartition(13) for t in TABLE_NAMES})
    for query in (demand.city_category_demand, geography.customer_city_profile,
                  coverage.all_city_category_gaps, coverage.coverage_cross_check):
        assert bag(query(spark, scattered)) == bag(query(spark, folder))


def test_estimate_is_zero_for_a_group_without_persons(spark):
    # Made-up buyers: city "a" has only accounts with no person.
    buyers = spark.createDataFrame(
        [("c1", None, "a"), ("c2", None, "a"), ("c3", "u1", "b"), ("c4", "u2", None)],
        "customer_id string, customer_unique_id string, customer_city string")
    purchases = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c4")],
                                      "order_id string, customer_id string")
    m = Marketplace(spark, frames={"buyers": buyers, "purchases": purchases})
    got = dict(geography.approx_distinct_persons_per_city(spark, m).collect())
    assert got == {"a": 0, "b": 1, None: 1}


@pytest.mark.parametrize("scale", SCALES)
def test_both_seller_counts_agree_when_every_line_resolves(spark, scale):
    folder = data_dir(scale)
    m = Marketplace(spark, folder)
    known = (m.purchases.join(m.buyers.select("customer_id"), "customer_id", "left_semi")
             .select("order_id"))
    frames = {t: m.table(t) for t in TABLE_NAMES}
    frames["order_lines"] = m.order_lines.join(known, "order_id", "left_semi")
    clean = Marketplace(spark, frames=frames)
    for city in ("vila serena", "nova vesafa"):
        check = coverage.coverage_cross_check(spark, clean, city)
        assert check.where("differs").count() == 0
        assert bag(coverage.city_sellers_per_category(spark, clean, city)) == bag(
            coverage.city_category_coverage(spark, clean, city))


@pytest.mark.parametrize("scale", SCALES)
def test_small_groups_are_estimated_exactly(spark, scale):
    folder = data_dir(scale)
    exact = coverage.all_city_sellers_per_category(spark, folder)
    approx = coverage.approx_sellers_per_category_city(spark, folder)
    keys = ["seller_city", "product_category_name"]
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys]).collect()
    small = [r for r in joined if r.sellers_number < 100]
    assert small and all(r.sellers_estimate == r.sellers_number for r in small)
