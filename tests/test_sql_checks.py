"""Jobs over typed tables compared with expected-result SQL run by DuckDB on the same Parquet files."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import diff, rows_of, tuples
from tidelog.plans import log_jobs, table_jobs

TABLES = ["shop_customers", "shop_orders", "shop_order_items", "order_changes", "customer_changes", "cdc_topic"]

CASES = {
    "current_table_from_log": (log_jobs.current_table_from_log, log_jobs.CURRENT_ORDERS_SQL),
    "current_customers_from_log": (log_jobs.current_customers_from_log, log_jobs.CURRENT_CUSTOMERS_SQL),
    "table_as_of_position": (log_jobs.table_as_of_position, log_jobs.ORDERS_AS_OF_SQL),
    "row_validity_ranges": (log_jobs.row_validity_ranges, log_jobs.ORDER_VALIDITY_RANGES_SQL),
    "deleted_rows_report": (log_jobs.deleted_rows_report, log_jobs.DELETED_ORDERS_SQL),
    "order_lifecycle_durations": (log_jobs.order_lifecycle_durations, log_jobs.ORDER_LIFECYCLES_SQL),
    "order_status_transitions": (log_jobs.order_status_transitions, log_jobs.ORDER_STATUS_TRANSITIONS_SQL),
    "net_changes_between_positions": (log_jobs.net_changes_between_positions, log_jobs.NET_ORDER_CHANGES_SQL),
    "daily_order_revenue": (log_jobs.daily_order_revenue, log_jobs.DAILY_ORDER_REVENUE_SQL),
    "top_customers_by_spend": (log_jobs.top_customers_by_spend, log_jobs.TOP_CUSTOMERS_SQL),
    "guest_checkout_share": (log_jobs.guest_checkout_share, log_jobs.GUEST_CHECKOUT_SHARE_SQL),
    "enrich_order_changes": (log_jobs.enrich_order_changes, log_jobs.ENRICHED_ORDER_CHANGES_SQL),
    "snapshot_then_changes": (log_jobs.snapshot_then_changes, log_jobs.SNAPSHOT_THEN_CHANGES_SQL),
    "order_status_by_day": (log_jobs.order_status_by_day, log_jobs.ORDER_STATUS_BY_DAY_SQL),
    "orders_with_customer_at_purchase": (log_jobs.orders_with_customer_at_purchase, log_jobs.ORDERS_WITH_CUSTOMER_AT_PURCHASE_SQL),
    "snapshot_scan": (table_jobs.snapshot_scan, table_jobs.SNAPSHOT_SCAN_SQL),
    "capture_changes": (table_jobs.capture_changes, table_jobs.CAPTURED_ORDER_CHANGES_SQL),
    "decimal_as_string": (table_jobs.decimal_as_string, table_jobs.DECIMAL_TEXT_ROUND_TRIP_SQL),
    "update_with_touch": (table_jobs.update_with_touch, table_jobs.TOUCHED_CUSTOMERS_SQL),
    "delete_where": (table_jobs.delete_where, table_jobs.REMAINING_ORDERS_SQL),
    "constraint_check": (table_jobs.constraint_check, table_jobs.CONSTRAINT_VIOLATIONS_SQL),
    "email_duplicates_casefold": (table_jobs.email_duplicates_casefold, table_jobs.CASEFOLD_EMAIL_COLLISIONS_SQL),
    "customer_order_summary": (table_jobs.customer_order_summary, table_jobs.CUSTOMER_ORDER_SUMMARY_SQL),
    "order_total_mismatch": (table_jobs.order_total_mismatch, table_jobs.ORDER_TOTAL_MISMATCH_SQL),
    "top_products_by_units": (table_jobs.top_products_by_units, table_jobs.TOP_PRODUCTS_SQL),
    "merge_changes_into_table": (table_jobs.merge_changes_into_table, table_jobs.MERGED_ORDERS_SQL),
}


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_expected_sql(spark, request, name, scale):
    from tests.conftest import data_dir

    base = request.getfixturevalue("medium") if scale == "medium" else data_dir("odd")
    job, sql = CASES[name]
    got = rows_of(job(spark, base))
    want = tuples(duck(base).execute(sql).fetchall())
    assert got == want, diff(got, want)
