"""Queries over the test tables against reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from fieldline.plans import customers, events, keyed, sheets, teams, words

CASES = [
    (events.action_counts, events.ACTION_COUNTS_SQL),
    (events.event_dedup, events.EVENT_DEDUP_SQL),
    (events.daily_action_users, events.DAILY_ACTION_USERS_SQL),
    (events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    (events.purchase_path_count, events.PURCHASE_PATH_COUNT_SQL),
    (events.purchase_path_by_channel, events.PURCHASE_PATH_BY_CHANNEL_SQL),
    (events.purchase_journeys, events.PURCHASE_JOURNEYS_SQL),
    (events.app_sessions_batch, events.APP_SESSIONS_SQL),
    (events.user_retention, events.USER_RETENTION_SQL),
    (keyed.multi_source_cogroup_chunks, keyed.MULTI_SOURCE_COGROUP_CHUNKS_SQL),
    (sheets.team_goal_subtotals, sheets.TEAM_GOAL_SUBTOTALS_SQL),
    (events.concurrent_sessions, events.CONCURRENT_SESSIONS_SQL),
    (events.customer_usage_figures, events.CUSTOMER_USAGE_FIGURES_SQL),
    (keyed.multi_source_totals, keyed.MULTI_SOURCE_TOTALS_SQL),
    (words.line_token_weights, words.LINE_TOKEN_WEIGHTS_SQL),
    (sheets.team_sheet_history, sheets.TEAM_SHEET_HISTORY_SQL),
    (keyed.multi_source_union_totals, keyed.MULTI_SOURCE_UNION_TOTALS_SQL),
    (keyed.multi_source_cogroup, keyed.MULTI_SOURCE_COGROUP_SQL),
    (keyed.composite_key_collisions, keyed.COMPOSITE_KEY_COLLISIONS_SQL),
    (keyed.values_by_key1, keyed.VALUES_BY_KEY_SQL),
    (keyed.keyed_totals_merge, keyed.KEY_TOTALS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.token_rows, words.TOKEN_ROWS_SQL),
    (words.token_counts_by_source, words.TOKEN_COUNTS_BY_SOURCE_SQL),
    (words.top_tokens, words.TOP_TOKENS_SQL),
    (teams.duplicate_feed_lines, teams.DUPLICATE_FEED_LINES_SQL),
    (customers.csv_header_skip, customers.CSV_HEADER_SKIP_SQL),
    (customers.csv_plain_split, customers.CSV_PLAIN_SPLIT_SQL),
    (customers.csv_null_tokens, customers.CSV_NULL_TOKENS_SQL),
    (customers.customer_header_check, customers.CUSTOMER_HEADER_CHECK_SQL),
    (sheets.team_sheet_stats, sheets.TEAM_SHEET_STATS_SQL),
    (sheets.team_sheet_upsert, sheets.TEAM_SHEET_UPSERT_SQL),
    (sheets.league_top_scorers, sheets.LEAGUE_TOP_SCORERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    assert_same(query(spark, data_dir), data_dir, sql)
