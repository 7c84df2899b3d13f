"""Each query equals its SQL statement run by DuckDB, on clean and on messy tables.

The messy copy ("odd") has null keys, repeated rows and repeated keys.
"""

import os

import pytest

from marketlens.ml import features
from marketlens.plans import (audit, catalog, coverage, deliveries, demand, geography, loyalty, payments,
                              reports, reviews, spelling)
from marketlens.sources import ingest
from marketlens.streaming import matching
from marketlens.streaming import queries as streaming
from oracle import assert_same_rows
from table_folders import data_dir

CASES = [
    (demand.order_line_facts, demand.ORDER_LINE_FACTS_SQL),
    (demand.sold_categories, demand.SOLD_CATEGORIES_SQL),
    (demand.sold_category_count, demand.SOLD_CATEGORY_COUNT_SQL),
    (demand.city_category_demand, demand.CITY_CATEGORY_DEMAND_SQL),
    (demand.top_cities_for_category, demand.TOP_CITIES_FOR_CATEGORY_SQL),
    (demand.category_demand_in_city, demand.CATEGORY_DEMAND_IN_CITY_SQL),
    (demand.top_cities_per_category, demand.TOP_CITIES_PER_CATEGORY_SQL),
    (demand.top_categories_per_city, demand.TOP_CATEGORIES_PER_CITY_SQL),
    (geography.customer_order_counts, geography.CUSTOMER_ORDER_COUNTS_SQL),
    (geography.customer_city_profile, geography.CUSTOMER_CITY_PROFILE_SQL),
    (geography.top_customer_cities, geography.TOP_CUSTOMER_CITIES_SQL),
    (geography.top_seller_cities, geography.TOP_SELLER_CITIES_SQL),
    (geography.customers_by_order_count, geography.CUSTOMERS_BY_ORDER_COUNT_SQL),
    (geography.city_buyers_and_sellers, geography.CITY_BUYERS_AND_SELLERS_SQL),
    (coverage.city_sellers_per_category, coverage.CITY_SELLERS_PER_CATEGORY_SQL),
    (coverage.all_city_sellers_per_category, coverage.ALL_CITY_SELLERS_PER_CATEGORY_SQL),
    (coverage.city_seller_assortment, coverage.CITY_SELLER_ASSORTMENT_SQL),
    (coverage.city_category_coverage, coverage.CITY_CATEGORY_COVERAGE_SQL),
    (coverage.city_coverage_total, coverage.CITY_COVERAGE_TOTAL_SQL),
    (coverage.city_coverage_total_from_lines, coverage.CITY_COVERAGE_TOTAL_FROM_LINES_SQL),
    (coverage.city_category_gaps, coverage.CITY_CATEGORY_GAPS_SQL),
    (coverage.all_city_coverage_totals, coverage.ALL_CITY_COVERAGE_TOTALS_SQL),
    (coverage.all_city_category_gaps, coverage.ALL_CITY_CATEGORY_GAPS_SQL),
    (coverage.coverage_cross_check, coverage.COVERAGE_CROSS_CHECK_SQL),
    (payments.payment_type_popularity, payments.PAYMENT_TYPE_POPULARITY_SQL),
    (reviews.product_reviews, reviews.PRODUCT_REVIEWS_SQL),
    (reviews.category_review_scores, reviews.CATEGORY_REVIEW_SCORES_SQL),
    (reviews.five_star_review_counts, reviews.FIVE_STAR_REVIEW_COUNTS_SQL),
    (catalog.category_product_counts, catalog.CATEGORY_PRODUCT_COUNTS_SQL),
    (catalog.frequent_categories, catalog.FREQUENT_CATEGORIES_SQL),
    (catalog.category_training_set, catalog.CATEGORY_TRAINING_SET_SQL),
    (audit.table_row_counts, audit.TABLE_ROW_COUNTS_SQL),
    (audit.join_key_audit, audit.JOIN_KEY_AUDIT_SQL),
    (audit.orders_after_each_join, audit.ORDERS_AFTER_EACH_JOIN_SQL),
    (reports.city_presence_report, reports.CITY_PRESENCE_REPORT_SQL),
    (reports.category_demand_report, demand.CITY_CATEGORY_DEMAND_SQL),
    (reports.city_seller_coverage_report, coverage.CITY_CATEGORY_GAPS_SQL),
    (reports.payment_type_report, payments.PAYMENT_TYPE_POPULARITY_SQL),
    (reports.category_review_report, reviews.CATEGORY_REVIEW_SCORES_SQL),
    (reports.export_report_csv, reports.EXPORT_REPORT_CSV_SQL),
    (ingest.ingest_marketplace_tables, ingest.INGEST_MARKETPLACE_TABLES_SQL),
    (streaming.streaming_order_dedup_sink, streaming.STREAMING_ORDER_DEDUP_SINK_SQL),
    (streaming.streaming_daily_order_counts, streaming.STREAMING_DAILY_ORDER_COUNTS_SQL),
    (matching.late_delivery_alerts, matching.LATE_DELIVERY_ALERTS_SQL),
    (matching.streaming_order_payments, matching.STREAMING_ORDER_PAYMENTS_SQL),
    (spelling.city_spelling_variants, spelling.CITY_SPELLING_VARIANTS_SQL),
    (loyalty.monthly_buyer_retention, loyalty.MONTHLY_BUYER_RETENTION_SQL),
    (loyalty.last_review_before_order, loyalty.LAST_REVIEW_BEFORE_ORDER_SQL),
    (demand.monthly_demand_totals, demand.MONTHLY_DEMAND_TOTALS_SQL),
    (payments.order_payment_reconciliation, payments.ORDER_PAYMENT_RECONCILIATION_SQL),
    (reviews.complaint_words, reviews.COMPLAINT_WORDS_SQL),
    (deliveries.seller_scorecard, deliveries.SELLER_SCORECARD_SQL),
    (features.feature_vocabularies, features.FEATURE_VOCABULARIES_SQL),
    (features.category_label_index, features.CATEGORY_LABEL_INDEX_SQL),
    (features.train_test_assignment, features.TRAIN_TEST_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, folder), folder, sql)
