"""Jobs by name, for the command line (`python -m eventide`) and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import behavior, cells, clicks, documents, feed, gifts, logins, orders, phones, streams, visits

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "click_projection": clicks.click_projection,
    "filter_user_clicks": clicks.filter_user_clicks,
    "keyword_filter_urls": clicks.keyword_filter_urls,
    "expand_click_rows": clicks.expand_click_rows,
    "split_clicks_by_user": clicks.split_clicks_by_user,
    "route_clicks": clicks.route_clicks,
    "sql_user_url_counts": clicks.sql_user_url_counts,
    "redistribute_clicks": clicks.redistribute_clicks,
    "click_url_parts": clicks.click_url_parts,
    "click_time_buckets": clicks.click_time_buckets,
    "user_name_hash": clicks.user_name_hash,
    "url_query_pieces": clicks.url_query_pieces,
    "task_setup_map": clicks.task_setup_map,
    "console_preview": clicks.console_preview,
    "clicks_per_user": clicks.clicks_per_user,
    "dedupe_clicks": clicks.dedupe_clicks_to_table,
    "approx_daily_unique_users": clicks.approx_daily_unique_users,
    "global_top_users": clicks.global_top_users,
    "last_url_per_user": clicks.last_url_per_user,
    "index_click_documents": clicks.index_click_documents,
    "tumble_user_counts": clicks.tumble_user_counts,
    "hop_url_counts": clicks.hop_url_counts,
    "cumulate_user_counts": clicks.cumulate_user_counts,
    "window_unique_users": clicks.window_unique_users,
    "window_views_per_user": clicks.window_views_per_user,
    "window_early_fire": clicks.window_early_fire,
    "hop_top_urls": clicks.hop_top_urls,
    "tumble_top_users": clicks.tumble_top_users,
    "window_top_counts": clicks.window_top_counts,
    "running_url_count": clicks.running_url_count,
    "running_max_ts": clicks.running_max_ts,
    "running_min_by": clicks.running_min_by,
    "running_visit_reduce": clicks.running_visit_reduce,
    "running_leader": clicks.running_leader_job,
    "count_changelog": clicks.count_changelog_job,
    "every_fifth_average": clicks.every_fifth_average,
    "moving_average_ts": clicks.moving_average_ts,
    "expiring_last_click": clicks.expiring_last_click,
    "running_user_profile": clicks.running_user_profile,
    "dynamic_rule_match": clicks.dynamic_rule_match,
    "event_time_timers": clicks.event_time_timers,
    "processing_time_timers": clicks.processing_time_timers,
    "periodic_user_counts": clicks.periodic_user_counts,
    "tag_late_clicks": clicks.tag_late_clicks,
    "late_tolerant_counts": clicks.late_tolerant_counts,
    "write_click_partitions": clicks.write_click_partitions,
    "write_click_lines": clicks.write_click_lines,
    "write_json_table": clicks.write_json_table,
    "word_count": documents.word_count,
    "parse_click_feed": feed.parse_click_feed,
    "top_urls_from_feed": feed.top_urls_from_feed,
    "union_click_sources": feed.union_click_sources,
    "clicks_to_topic": feed.clicks_to_topic,
    "click_feed_to_json": feed.click_feed_to_json,
    "arrival_window_word_count": feed.arrival_window_word_count,
    "window_join_orders_clicks": orders.window_join_orders_clicks,
    "interval_join_orders_clicks": orders.interval_join_orders_clicks,
    "window_cogroup_orders_clicks": orders.window_cogroup_orders_clicks,
    "order_payment_history_join": orders.order_payment_history_join,
    "co_map_orders_payments": orders.co_map_orders_payments,
    "reconcile_payments": orders.reconcile_payments,
    "reconcile_summary_hourly": orders.reconcile_summary_hourly,
    "order_paid_within": orders.order_paid_within,
    "order_timeouts": orders.order_timeouts,
    "login_fail_three": logins.login_fail_three,
    "login_fail_repeat": logins.login_fail_repeat,
    "login_state_machine": logins.login_state_machine,
    "gift_time_convert": gifts.gift_time_convert,
    "weighted_avg_gift_time": gifts.weighted_avg_gift_time,
    "daily_gift_leaderboard": gifts.daily_gift_leaderboard,
    "gift_window_totals": streams.gift_window_totals,
    "city_daily_visitors": phones.city_daily_visitors,
    "approx_city_distinct_phones": phones.approx_city_distinct_phones,
    "city_distinct_phones": streams.city_distinct_phones,
    "stream_click_feed": streams.stream_click_feed,
    "buffered_delivery": clicks.buffered_delivery,
    "cdc_route": streams.cdc_route,
    "apply_cell_mutations": cells.apply_cell_mutations,
    "lookup_cells": cells.lookup_cells,
    "scan_cell_range": cells.scan_cell_range,
    "write_wide_rows": cells.write_wide_rows,
    "read_wide_rows": cells.read_wide_rows,
    "profile_struct_columns": cells.profile_struct_columns,
    "behavior_log_clean": behavior.behavior_log_clean,
    "too_late_clicks": clicks.too_late_clicks,
    "late_window_updates": clicks.late_window_updates,
    "csv_click_table": clicks.csv_click_table,
    "write_click_branches": clicks.write_click_branches,
    "write_click_routes": clicks.write_click_routes,
    "dedupe_clicks_stream": streams.dedupe_clicks_stream,
    "global_top_users_stream": streams.global_top_users_stream,
    "login_attack_incidents": streams.login_attack_incidents,
    "reconcile_payments_stream": streams.reconcile_payments_stream,
    "rule_match_outcomes": streams.rule_match_outcomes,
    "early_url_counts_stream": streams.early_url_counts_stream,
    "count_changelog_stream": streams.count_changelog_stream,
    "order_last_touch": orders.order_last_touch,
    "order_payment_audit": orders.order_payment_audit,
    "visit_sessions": visits.visit_sessions,
    "daily_purchase_funnel": behavior.daily_purchase_funnel,
    "user_retention": behavior.user_retention,
    "city_flows": phones.city_flows,
}
