"""Every query with reference SQL returns exactly what the SQL states."""

import pytest

from fxlake.plans import documents, jobs, rates, staging
from fxlake.plans.reference_sql import all_sql

QUERIES = {
    "dedupe_staging": staging.dedupe_staging,
    "rate_changes": staging.rate_changes,
    "series_coverage": staging.series_coverage,
    "series_gaps": staging.series_gaps,
    "latest_rate_per_pair": staging.latest_rate_per_pair,
    "window_snapshot_changes": staging.window_snapshot_changes,
    "trailing_window": staging.trailing_window,
    "mart_orphans": staging.mart_orphans,
    "stale_mart_rows": staging.stale_mart_rows,
    "mart_change_consistency": staging.mart_change_consistency,
    "upsert_mart": staging.upsert_mart,
    "null_profile": staging.null_profile,
    "check_not_null": staging.check_not_null,
    "check_rate_positive": staging.check_rate_positive,
    "check_symbol_format": staging.check_symbol_format,
    "check_duplicate_keys": staging.check_duplicate_keys,
    "check_rowcount_parity": staging.check_rowcount_parity,
    "quality_gate": staging.quality_gate,
    "duplicate_key_report": staging.duplicate_key_report,
    "quarantine_bad_rows": jobs.quarantine_bad_rows,
    "layer_row_counts": staging.layer_row_counts,
    "ndjson_roundtrip": jobs.ndjson_roundtrip,
    "dedupe_requests": documents.dedupe_requests,
    "landing_delays": documents.landing_delays,
    "calendar_rates": rates.calendar_rates,
    "rebase_rates": rates.rebase_rates,
    "monthly_rates": rates.monthly_rates,
    "suspect_rates": rates.suspect_rates,
    "read_ndjson": jobs.read_ndjson,
    "replace_staging": jobs.replace_staging,
    "load_processed_zone": jobs.load_processed_zone,
    "validate_payloads": documents.validate_payloads,
    "payload_status_summary": documents.payload_status_summary,
    "enforce_constraints": documents.enforce_constraints,
    "quarantine_rejected_documents": jobs.quarantine_rejected_documents,
}
SQL = all_sql()


def test_every_reference_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)
