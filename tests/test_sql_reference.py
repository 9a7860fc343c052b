"""Every read-only query equals its reference SQL on the small and the odd tables."""

import pytest
from compare import diff, duck

from tidemark.plans import ingest, ingest_sql, report, report_sql, triage, triage_sql

CASES = {
    "resolve_folders": (ingest.resolve_folders, ingest_sql.RESOLVE_FOLDERS_SQL),
    "read_message_pages": (ingest.read_message_pages, ingest_sql.READ_MESSAGE_PAGES_SQL),
    "quarantine_invalid": (ingest.quarantine_invalid, ingest_sql.QUARANTINE_INVALID_SQL),
    "flatten_messages": (ingest.flatten_messages, ingest_sql.FLATTEN_MESSAGES_SQL),
    "append_new_emails": (ingest.append_new_emails, ingest_sql.APPEND_NEW_EMAILS_SQL),
    "next_email_table": (ingest.next_email_table, ingest_sql.NEXT_EMAIL_TABLE_SQL),
    "thread_response_times": (ingest.thread_response_times, ingest_sql.THREAD_RESPONSE_TIMES_SQL),
    "next_response_table": (ingest.next_response_table, ingest_sql.NEXT_RESPONSE_TABLE_SQL),
    "daily_next_response_table": (ingest.daily_next_response_table, ingest_sql.DAILY_NEXT_RESPONSE_TABLE_SQL),
    "upsert_responses": (ingest.upsert_responses, ingest_sql.UPSERT_RESPONSES_SQL),
    "incremental_response_table": (
        ingest.incremental_response_table,
        ingest_sql.INCREMENTAL_RESPONSE_TABLE_SQL,
    ),
    "scan_support_emails": (ingest.scan_support_emails, ingest_sql.SCAN_SUPPORT_EMAILS_SQL),
    "scan_responses": (ingest.scan_responses, ingest_sql.SCAN_RESPONSES_SQL),
    "reject_summary": (ingest.reject_summary, ingest_sql.REJECT_SUMMARY_SQL),
    "landing_stats_by_fetch": (ingest.landing_stats_by_fetch, ingest_sql.LANDING_STATS_BY_FETCH_SQL),
    "duplicate_landings": (ingest.duplicate_landings, ingest_sql.DUPLICATE_LANDINGS_SQL),
    "store_landing_drift": (ingest.store_landing_drift, ingest_sql.STORE_LANDING_DRIFT_SQL),
    "late_landings": (ingest.late_landings, ingest_sql.LATE_LANDINGS_SQL),
    "unknown_folder_landings": (ingest.unknown_folder_landings, ingest_sql.UNKNOWN_FOLDER_LANDINGS_SQL),
    "touched_thread_refresh": (ingest.touched_thread_refresh, ingest_sql.TOUCHED_THREAD_REFRESH_SQL),
    "default_window": (report.default_window, report_sql.DEFAULT_WINDOW_SQL),
    "filter_window": (report.filter_window, report_sql.FILTER_WINDOW_SQL),
    "join_responses": (report.join_responses, report_sql.JOIN_RESPONSES_SQL),
    "distinct_folders": (report.distinct_folders, report_sql.DISTINCT_FOLDERS_SQL),
    "volume_by_date_folder": (report.volume_by_date_folder, report_sql.VOLUME_BY_DATE_FOLDER_SQL),
    "volume_by_date": (report.volume_by_date, report_sql.VOLUME_BY_DATE_SQL),
    "overall_response_rate": (report.overall_response_rate, report_sql.OVERALL_RESPONSE_RATE_SQL),
    "avg_response_time": (report.avg_response_time, report_sql.AVG_RESPONSE_TIME_SQL),
    "response_rate_by_folder": (report.response_rate_by_folder, report_sql.RESPONSE_RATE_BY_FOLDER_SQL),
    "response_rate_by_folder_date": (
        report.response_rate_by_folder_date,
        report_sql.RESPONSE_RATE_BY_FOLDER_DATE_SQL,
    ),
    "avg_response_time_by_folder_date": (
        report.avg_response_time_by_folder_date,
        report_sql.AVG_RESPONSE_TIME_BY_FOLDER_DATE_SQL,
    ),
    "responded_by_date_folder": (report.responded_by_date_folder, report_sql.RESPONDED_BY_DATE_FOLDER_SQL),
    "folder_summary": (report.folder_summary, report_sql.FOLDER_SUMMARY_SQL),
    "folder_summary_custom": (report.folder_summary_custom, report_sql.FOLDER_SUMMARY_CUSTOM_SQL),
    "folder_date_rollup": (report.folder_date_rollup, report_sql.FOLDER_DATE_ROLLUP_SQL),
    "weekly_response_trend": (report.weekly_response_trend, report_sql.WEEKLY_RESPONSE_TREND_SQL),
    "hourly_volume": (report.hourly_volume, report_sql.HOURLY_VOLUME_SQL),
    "top_senders": (report.top_senders, report_sql.TOP_SENDERS_SQL),
    "sender_domain_volume": (report.sender_domain_volume, report_sql.SENDER_DOMAIN_VOLUME_SQL),
    "email_store_profile": (report.email_store_profile, report_sql.EMAIL_STORE_PROFILE_SQL),
    "thread_stats": (report.thread_stats, report_sql.THREAD_STATS_SQL),
    "unanswered_threads": (report.unanswered_threads, report_sql.UNANSWERED_THREADS_SQL),
    "stale_responses": (report.stale_responses, report_sql.STALE_RESPONSES_SQL),
    "daily_new_threads": (report.daily_new_threads, report_sql.DAILY_NEW_THREADS_SQL),
    "latest_message_state": (triage.latest_message_state, triage_sql.LATEST_MESSAGE_STATE_SQL),
    "backlog_unread_by_folder": (triage.backlog_unread_by_folder, triage_sql.BACKLOG_UNREAD_BY_FOLDER_SQL),
    "scan_unread": (triage.scan_unread, triage_sql.SCAN_UNREAD_SQL),
    "scan_unread_capped": (triage.scan_unread_capped, triage_sql.SCAN_UNREAD_CAPPED_SQL),
    "project_triage_input": (triage.project_triage_input, triage_sql.PROJECT_TRIAGE_INPUT_SQL),
    "classify_domain_rules": (triage.classify_domain_rules, triage_sql.CLASSIFY_DOMAIN_RULES_SQL),
    "extract_entity_rules": (triage.extract_entity_rules, triage_sql.EXTRACT_ENTITY_RULES_SQL),
    "read_reference_sheet": (triage.read_reference_sheet, triage_sql.READ_REFERENCE_SHEET_SQL),
    "sheet_lookup_index": (triage.sheet_lookup_index, triage_sql.SHEET_LOOKUP_INDEX_SQL),
    "sheet_duplicate_ids": (triage.sheet_duplicate_ids, triage_sql.SHEET_DUPLICATE_IDS_SQL),
    "lookup_entities": (triage.lookup_entities, triage_sql.LOOKUP_ENTITIES_SQL),
    "generate_reply_template": (triage.generate_reply_template, triage_sql.GENERATE_REPLY_TEMPLATE_SQL),
    "route_messages": (triage.route_messages, triage_sql.ROUTE_MESSAGES_SQL),
    "new_decisions": (triage.new_decisions, triage_sql.NEW_DECISIONS_SQL),
    "build_outbox": (triage.build_outbox, triage_sql.BUILD_OUTBOX_SQL),
    "outbox_payloads": (triage.outbox_payloads, triage_sql.OUTBOX_PAYLOADS_SQL),
    "mark_read": (triage.mark_read, triage_sql.MARK_READ_SQL),
    "automation_totals": (triage.automation_totals, triage_sql.AUTOMATION_TOTALS_SQL),
    "domain_breakdown": (triage.domain_breakdown, triage_sql.DOMAIN_BREAKDOWN_SQL),
    "automation_rate_by_day": (triage.automation_rate_by_day, triage_sql.AUTOMATION_RATE_BY_DAY_SQL),
    "reason_breakdown_by_week": (triage.reason_breakdown_by_week, triage_sql.REASON_BREAKDOWN_BY_WEEK_SQL),
    "repeat_decisions": (triage.repeat_decisions, triage_sql.REPEAT_DECISIONS_SQL),
    "decided_still_unread": (triage.decided_still_unread, triage_sql.DECIDED_STILL_UNREAD_SQL),
    "sheet_coverage_by_domain": (triage.sheet_coverage_by_domain, triage_sql.SHEET_COVERAGE_BY_DOMAIN_SQL),
    "entity_mentions_top": (triage.entity_mentions_top, triage_sql.ENTITY_MENTIONS_TOP_SQL),
    "response_sla_by_week": (report.response_sla_by_week, report_sql.RESPONSE_SLA_BY_WEEK_SQL),
    "thread_concentration": (report.thread_concentration, report_sql.THREAD_CONCENTRATION_SQL),
    "folder_moves": (ingest.folder_moves, ingest_sql.FOLDER_MOVES_SQL),
    "report_panels": (report.report_panels, report_sql.REPORT_PANELS_SQL),
    "report_history_by_fetch": (report.report_history_by_fetch, report_sql.REPORT_HISTORY_BY_FETCH_SQL),
    "response_changes_by_fetch": (ingest.response_changes_by_fetch, ingest_sql.RESPONSE_CHANGES_BY_FETCH_SQL),
    "reply_drafts": (triage.reply_drafts, triage_sql.REPLY_DRAFTS_SQL),
    "replay_decisions": (triage.replay_decisions, triage_sql.REPLAY_DECISIONS_SQL),
    "forwarded_follow_up": (triage.forwarded_follow_up, triage_sql.FORWARDED_FOLLOW_UP_SQL),
    "suggest_sheet_rows": (triage.suggest_sheet_rows, triage_sql.SUGGEST_SHEET_ROWS_SQL),
    "repair_missing_threads": (ingest.repair_missing_threads, ingest_sql.REPAIR_MISSING_THREADS_SQL),
    "unread_age_buckets": (triage.unread_age_buckets, triage_sql.UNREAD_AGE_BUCKETS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, tables, name):
    d, con = tables
    fn, sql = CASES[name]
    problem = diff(fn(spark, d), con, sql)
    assert problem is None, problem
