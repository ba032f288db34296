"""Plan shape of the fact build: equi-joins only, no Python evaluation, filters at the scan."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timezone

import pytest

from farthing.plans.fact import build_fact
from farthing.plans.ledgers import cost_ledger
from farthing.sources.tables import read_payment_sources

NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def fact_plan(spark, smallest):
    return plan(build_fact(read_payment_sources(spark, smallest), NOW))


@pytest.mark.parametrize("node", ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                                  "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"])
def test_fact_plan_has_no(fact_plan, node):
    assert node not in fact_plan


def test_rule_filters_reach_the_scan(spark, smallest):
    text = plan(cost_ledger(read_payment_sources(spark, smallest), NOW))
    assert "PushedFilters: [In(transactionstatus" in text or "In(transactionstatus" in text
    assert "TransactionTypes_SEND_BANK_PAYMENT" in text


def test_spine_reads_only_the_columns_it_needs(fact_plan):
    spine_scans = [line for line in fact_plan.splitlines()
                   if line.startswith("ReadSchema") and "walletdetailsid" in line and "narration" not in line]
    assert spine_scans, "the key joins should read a narrow projection of the transactions"


def test_fact_reads_the_transactions_three_times(fact_plan):
    assert fact_plan.count("transactions_dimension.parquet]") == 3


def test_incremental_batch_prunes_ledger_input(spark, smallest):
    from datetime import datetime as dt

    from farthing.operators.loading import newer_than

    src = read_payment_sources(spark, smallest)
    td = src.transactions_dimension
    batch_rows = newer_than(td, dt(2024, 7, 1, 3))
    sharing = td.join(batch_rows.select("txndetailsid").distinct(), "txndetailsid", "left_semi")
    text = plan(build_fact(src, NOW, spine_rows=batch_rows, ledger_src=src.replace(transactions_dimension=sharing)))
    assert "LeftSemi" in text
    assert "GreaterThan(loaddate,2024-07-01T03:00)" in text.replace(" ", "") or "loaddate > 2024-07-01 03:00:00" in text


def test_contract_report_reads_the_checked_rows_once(spark, smallest):
    from farthing.operators.contracts import ForeignKey, contract_report

    src = read_payment_sources(spark, smallest)
    fks = [ForeignKey("walletdetailsid", "wallets", "walletid"), ForeignKey("txntype", "tariffs", "transactiontype")]
    report = contract_report(src.transactions_dimension, ["id"], ["id"], fks,
                             {"wallets": src.wallets_dimension, "tariffs": src.meeza_cost})
    assert plan(report).count("transactions_dimension.parquet]") == 1


def test_client_details_are_not_shuffled(fact_plan):
    shuffles = [part.split("\n\n")[0] for part in fact_plan.split(") Exchange\n")[1:]]
    assert shuffles and not any("clientdetails" in s for s in shuffles)


def test_rollup_counts_transactions_without_repeating_them(spark, smallest):
    from farthing.plans.activity import profit_rollup
    from farthing.plans.refresh import empty_fact

    src = read_payment_sources(spark, smallest)
    assert "distinct" not in plan(profit_rollup(empty_fact(spark), src.transactions_dimension, src.date_dimension)).lower()
