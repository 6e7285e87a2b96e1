"""Every query with a SQL statement of its result matches DuckDB on the small tables."""

import pytest

from cobasket.plans import analytics, copurchase, feed, merchandising, validation

from helpers import duck_rows, rows_of

CASES = [
    (copurchase.copurchase_counts, copurchase.COPURCHASE_COUNTS_SQL),
    (copurchase.ranked_pair_counts, copurchase.COPURCHASE_COUNTS_SQL),
    (copurchase.top_pairs, copurchase.TOP_PAIRS_SQL),
    (copurchase.canonical_pairs, copurchase.CANONICAL_PAIRS_SQL),
    (copurchase.purchases, copurchase.PURCHASES_SQL),
    (copurchase.distinct_purchases, copurchase.DISTINCT_PURCHASES_SQL),
    (copurchase.baskets, copurchase.BASKETS_SQL),
    (copurchase.basket_pairs, copurchase.BASKET_PAIRS_SQL),
    (copurchase.pair_count_lines, copurchase.PAIR_COUNT_LINES_SQL),
    (copurchase.basket_size_histogram, copurchase.BASKET_SIZE_HISTOGRAM_SQL),
    (copurchase.heaviest_baskets, copurchase.HEAVIEST_BASKETS_SQL),
    (copurchase.pair_count_summary, copurchase.PAIR_COUNT_SUMMARY_SQL),
    (copurchase.sampled_pair_counts, copurchase.SAMPLED_PAIR_COUNTS_SQL),
    (feed.feed_ingest_text_quarantine, feed.FEED_INGEST_TEXT_QUARANTINE_SQL),
    (feed.feed_ingest_csv_quarantine, feed.FEED_INGEST_CSV_QUARANTINE_SQL),
    (feed.feed_copurchase_with_quarantine, feed.FEED_COPURCHASE_WITH_QUARANTINE_SQL),
    (feed.feed_file_quality, feed.FEED_FILE_QUALITY_SQL),
    (feed.dialect_disagreement_lines, feed.DIALECT_DISAGREEMENT_LINES_SQL),
    (feed.orders_split_across_files, feed.ORDERS_SPLIT_ACROSS_FILES_SQL),
    (feed.resent_file_detection, feed.RESENT_FILE_DETECTION_SQL),
    (analytics.association_rules, analytics.ASSOCIATION_RULES_SQL),
    (analytics.similar_products, analytics.SIMILAR_PRODUCTS_SQL),
    (analytics.top_partners_per_product, analytics.TOP_PARTNERS_PER_PRODUCT_SQL),
    (analytics.product_copurchase_totals, analytics.PRODUCT_COPURCHASE_TOTALS_SQL),
    (analytics.named_top_pairs, analytics.NAMED_TOP_PAIRS_SQL),
    (analytics.copurchase_by_store, analytics.COPURCHASE_BY_STORE_SQL),
    (analytics.store_top_pairs, analytics.STORE_TOP_PAIRS_SQL),
    (analytics.weekly_pair_counts, analytics.WEEKLY_PAIR_COUNTS_SQL),
    (analytics.copurchase_by_shopper, analytics.COPURCHASE_BY_SHOPPER_SQL),
    (analytics.frequent_triples, analytics.FREQUENT_TRIPLES_SQL),
    (validation.unknown_product_rows, validation.UNKNOWN_PRODUCT_ROWS_SQL),
    (validation.orphan_order_items, validation.ORPHAN_ORDER_ITEMS_SQL),
    (validation.late_order_lines, validation.LATE_ORDER_LINES_SQL),
    (validation.order_items_dedup, validation.ORDER_ITEMS_DEDUP_SQL),
    (merchandising.repeat_basket_pairs, merchandising.REPEAT_BASKET_PAIRS_SQL),
    (merchandising.net_basket_pairs, merchandising.NET_BASKET_PAIRS_SQL),
    (merchandising.pair_lift_by_department, merchandising.PAIR_LIFT_BY_DEPARTMENT_SQL),
    (merchandising.substitute_products, merchandising.SUBSTITUTE_PRODUCTS_SQL),
    (merchandising.dialect_pair_count_differences, merchandising.DIALECT_PAIR_COUNT_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, small_dir, query, sql):
    assert rows_of(query(spark, small_dir)) == duck_rows(small_dir, sql)


@pytest.mark.parametrize("query,sql", [
    (copurchase.copurchase_counts, copurchase.COPURCHASE_COUNTS_SQL),
    (analytics.copurchase_by_store, analytics.COPURCHASE_BY_STORE_SQL),
    (feed.resent_file_detection, feed.RESENT_FILE_DETECTION_SQL),
    (validation.order_items_dedup, validation.ORDER_ITEMS_DEDUP_SQL),
], ids=["counts", "by_store", "resent", "dedup"])
def test_odd_tables(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert rows_of(query(spark, odd)) == duck_rows(odd, sql)


def test_weeks_do_not_depend_on_the_session_time_zone(spark, small_dir):
    want = duck_rows(small_dir, analytics.WEEKLY_PAIR_COUNTS_SQL)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows_of(analytics.weekly_pair_counts(spark, small_dir)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lines_that_a_dialect_refuses_go_to_quarantine(spark, small_dir, scratch):
    lines = feed.order_feed(spark, small_dir)
    feed.write_ingested(lines, "text", f"{scratch}/lines")
    kept = feed.read_quarantine(spark, f"{scratch}/lines")
    assert kept.count() + feed.read_ingested(spark, f"{scratch}/lines").count() == lines.count()
    assert kept.exceptAll(lines.select("file_name", "line_no", "line")).isEmpty()
    assert not kept.isEmpty()
