"""Hand-checked results on the tiny golden marketplace (city 'alpha', category 'bed')."""

from collections import Counter

import pytest

from golden import golden
from marketlens.plans import catalog, coverage, demand, geography, payments, reviews

N = None
CITY = "alpha"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def m(spark):
    return golden(spark)


def test_customer_order_counts(spark, m):
    assert rows(geography.customer_order_counts(spark, m)) == Counter([
        ("u1", 3, "c1", "alpha", "o1"), ("u1", 3, "c2", "alpha", "o2"),
        ("u1", 3, "c3", "beta", "o3"), ("u2", 1, "c4", "beta", "o4"), ("u3", 1, "c5", N, "o5")])


def test_customer_city_profile(spark, m):
    assert rows(geography.customer_city_profile(spark, m)) == Counter([
        ("alpha", 2, "u1", 3, "c1", "o1"), ("alpha", 2, "u1", 3, "c2", "o2"),
        ("beta", 2, "u1", 3, "c3", "o3"), ("beta", 2, "u2", 1, "c4", "o4")])


def test_top_cities(spark, m):
    assert geography.top_customer_cities(spark, m).collect() == [("alpha", 2), ("beta", 2)]
    assert geography.top_seller_cities(spark, m).collect() == [
        ("alpha", 2), ("Alpha", 1), ("beta", 1), (N, 1)]


def test_order_line_facts(spark, m):
    assert rows(demand.order_line_facts(spark, m)) == Counter([
        ("p1", "o1", "c1", "alpha", 1, "s1", "bed"), ("p1", "o1", "c1", "alpha", 2, "s1", "bed"),
        ("p1", "o4", "c4", "beta", 2, "s3", "bed"), ("p1", "o5", "c5", N, 1, "s4", "bed"),
        ("p2", "o1", "c1", "alpha", 3, "s2", "bed"), ("p3", "o2", "c2", "alpha", 1, "s1", "toys"),
        ("p4", "o3", "c3", "beta", 1, "s5", "garden"), ("p5", "o4", "c4", "beta", 1, "s2", N)])


def test_demand(spark, m):
    assert rows(demand.sold_categories(spark, m)) == Counter(
        [("bed",), ("garden",), ("toys",), (N,)])
    assert demand.sold_category_count(spark, m).collect() == [(4,)]
    assert rows(demand.city_category_demand(spark, m)) == Counter([
        ("alpha", "bed", 3), ("alpha", "toys", 1), ("beta", "bed", 1), ("beta", "garden", 1),
        ("beta", N, 0), (N, "bed", 1)])
    assert demand.top_cities_for_category(spark, m, "bed").collect() == [
        ("alpha", "bed", 3), ("beta", "bed", 1), (N, "bed", 1)]
    assert rows(demand.category_demand_in_city(spark, m, CITY)) == Counter(
        [("alpha", "bed", 3), ("alpha", "toys", 1)])


def test_seller_coverage(spark, m):
    assert rows(coverage.city_sellers_per_category(spark, m, CITY)) == Counter([
        ("bed", "alpha", 2), ("tools", "alpha", 1), ("toys", "alpha", 1), (N, "alpha", 1)])
    assert rows(coverage.city_seller_assortment(spark, m, CITY)) == Counter([
        ("s1", "alpha", "bed"), ("s1", "alpha", "toys"), ("s2", "alpha", "bed"),
        ("s2", "alpha", N)])
    assert rows(coverage.city_category_coverage(spark, m, CITY)) == Counter([
        ("bed", "alpha", 2), ("toys", "alpha", 1), (N, "alpha", 1)])
    assert coverage.city_coverage_total(spark, m, CITY).collect() == [("alpha", 4)]
    assert coverage.city_coverage_total_from_lines(spark, m, CITY).collect() == [("alpha", 5)]
    assert coverage.city_category_gaps(spark, m, CITY).collect() == [("garden",)]
    assert coverage.city_coverage_total(spark, m, "nowhere").collect() == []


def test_cross_check_flags_orphan_lines(spark, m):
    # The line of order o8 has no buyer: only the lines-only count sees its 'tools'.
    assert rows(coverage.coverage_cross_check(spark, m, CITY)) == Counter([
        ("bed", 2, 2, False), ("toys", 1, 1, False), (N, 1, 1, False), ("tools", 1, 0, True)])


def test_all_city_gaps(spark, m):
    assert rows(coverage.all_city_category_gaps(spark, m)) == Counter([
        ("alpha", "garden"), ("beta", "garden"), ("beta", "toys"), ("Alpha", "bed"),
        ("Alpha", "toys")])


def test_payments(spark, m):
    assert rows(payments.payment_type_popularity(spark, m)) == Counter(
        [("card", 6), ("slip", 1), ("voucher", 3)])


def test_reviews(spark, m):
    assert rows(reviews.product_reviews(spark, m)) == Counter([
        ("p1", "o1", "r1", 5, "bed"), ("p1", "o4", "r4", 1, "bed"), ("p2", "o1", "r1", 5, "bed"),
        ("p3", "o2", "r2", 4, "toys"), ("p4", "o3", "r3", 5, "garden")])
    assert rows(reviews.category_review_scores(spark, m)) == Counter([
        ("bed", 1, 1), ("bed", 5, 2), ("garden", 5, 1), ("toys", 4, 1)])
    assert reviews.five_star_review_counts(spark, m).collect() == [
        (1, "bed", 2), (2, "garden", 1)]


def test_catalog(spark, m):
    assert rows(catalog.category_product_counts(spark, m)) == Counter([
        ("bed", 2), ("books", 1), ("garden", 1), ("tools", 1), ("toys", 1), (N, 2)])
    assert rows(catalog.frequent_categories(spark, m, 2)) == Counter([("bed", 2), (N, 2)])
    assert [tuple(r)[:5] for r in catalog.category_training_set(spark, m, 2).collect()] == [
        ("bed", 1, 1, 1, 100)]
