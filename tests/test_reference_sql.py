"""Every job with reference SQL returns exactly the rows its SQL states, on two table sets."""

from __future__ import annotations

import pytest

from farthing.jobs import activity, fact, functions, operators
from farthing.jobs.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_over

JOBS = {
    "source_scan": operators.source_scan,
    "load_high_watermark": operators.load_high_watermark,
    "project_padded": operators.project_padded,
    "filter_txn_type": operators.filter_txn_type,
    "filter_settled": operators.filter_settled,
    "filter_not_reversed": operators.filter_not_reversed,
    "case_when": operators.case_when,
    "between_inclusive": operators.between_inclusive,
    "agg_max_watermark": operators.agg_max_watermark,
    "union_distinct": operators.union_distinct,
    "fn_coalesce": functions.fn_coalesce,
    "fn_cast_double": functions.fn_cast_double,
    "fn_cast_cents": functions.fn_cast_cents,
    "fn_arithmetic": functions.fn_arithmetic,
    "fn_round_money": functions.fn_round_money,
    "fn_lower": functions.fn_lower,
    "fn_concat_text": functions.fn_concat_text,
    "fn_surrogate_key": functions.fn_surrogate_key,
    "fn_json_text": functions.fn_json_text,
    "fn_to_date": functions.fn_to_date,
    "fn_time_format": functions.fn_time_format,
    "check_primary_key": fact.check_primary_key,
    "shared_detail_ids": fact.shared_detail_ids,
    "late_rows_report": fact.late_rows_report,
    "type_coverage": fact.type_coverage,
    "current_version_conflicts": fact.current_version_conflicts,
    "price_period_gaps": activity.price_period_gaps,
    "wallet_sessions": activity.wallet_sessions,
    "linked_wallets": activity.linked_wallets,
    "daily_limit_breaches": activity.daily_limit_breaches,
}


def test_every_reference_sql_has_a_job():
    assert sorted(JOBS) == available()


@pytest.mark.parametrize("folder", ["smallest", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    actual = JOBS[name](spark, path).toPandas()
    expected = duckdb_over(path).execute(reference_sql(name)).df()
    assert_same_rows(actual, expected, name)
