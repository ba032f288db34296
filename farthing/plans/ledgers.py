"""The cost and revenue ledgers: distinct unions of the pricing rules.

A ledger is one row per distinct combination of a settled transaction row and
its rule's lookup matches; repeated source rows collapse, rows that differ in
any column (a later version, another price period) do not. The join-free
rules of a ledger run as one pass with one ``CASE`` per measure instead of one
scan per rule; rules with lookups keep their own branch so that only their
transactions enter the lookup joins. Spark de-duplicates the union once, with
map-side partial de-duplication before the shuffle.

The fact needs both ledgers at once, but only their totals per detail id.
``with_ledger_totals`` prices all rules in a single pass over the transactions
for it, and partitions them once, by that id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farthing.functions.text import compact_key
from farthing.operators.ledger import row_digest, union_distinct
from farthing.plans.rules import (
    COST_RULES,
    REVENUE_RULES,
    TXN_COLUMNS,
    PricingRule,
    bank_lines,
    merged_measures,
    merged_rows,
    of_types,
    priced_by,
    priced_rows,
    settled,
    types_of,
    with_disbursement,
    with_price,
    with_tariff,
)
from farthing.sources.tables import PaymentSources


def ledger_branches(rules: tuple[PricingRule, ...], src: PaymentSources, now: datetime) -> list[DataFrame]:
    """The priced rows of a ledger, not de-duplicated: one branch for all join-free rules, one for each other."""
    free = tuple(r for r in rules if r.attach is None)
    return ([merged_rows(free, src)] if free else []) + [priced_rows(r, src, now) for r in rules if r.attach is not None]


def build_ledger(rules: tuple[PricingRule, ...], src: PaymentSources, now: datetime) -> DataFrame:
    return union_distinct(*ledger_branches(rules, src, now))


def cost_ledger(src: PaymentSources, now: datetime) -> DataFrame:
    """All cost rules: transaction columns plus the twelve cost columns, distinct."""
    return build_ledger(COST_RULES, src, now)


def revenue_ledger(src: PaymentSources, now: datetime) -> DataFrame:
    """All revenue rules: transaction columns plus the nine revenue columns, distinct."""
    return build_ledger(REVENUE_RULES, src, now)


def ledger_totals(rules: tuple[PricingRule, ...], src: PaymentSources, now: datetime, totals: list[str],
                  count_name: str, key: str = "txndetailsid") -> DataFrame:
    """How many distinct ledger rows each detail id has per combination of unrounded totals.

    The fact needs no other column of a ledger, so the wide rows are not
    shuffled: a digest of the whole row stands for them when repeated rows are
    removed. The multiplicity keeps profit exact.
    """
    narrow = [b.select(key, *totals, row_digest(b).alias("digest")) for b in ledger_branches(rules, src, now)]
    return union_distinct(*narrow).groupBy(key, *totals).agg(F.count(F.lit(1)).alias(count_name))


COST_TOTALS = ["total_cost_before_vat", "total_cost_after_vat"]
REVENUE_TOTALS = ["total_revenue_before_vat", "total_revenue_after_vat"]

# Stands for ``txndetailsid`` wherever it is only a join key.
DETAIL_KEY = "detail_key"

LEDGERS = {"cost": (COST_RULES, COST_TOTALS), "revenue": (REVENUE_RULES, REVENUE_TOTALS)}


def _types_with(lookup: str) -> tuple[str, ...]:
    return types_of(tuple(r for r in (*COST_RULES, *REVENUE_RULES) if lookup in r.lookups))


def payment_details(src: PaymentSources) -> DataFrame:
    """Bank payment lines and disbursements in one table, both by the key of their detail id.

    Disbursements name a transaction's reference instead, so they get the
    detail ids of the settled transactions with that reference, and keep it.
    """
    lines = bank_lines(src).withColumn("detail", compact_key("originaltransactionid")).drop("bankpaymentid", "originaltransactionid")
    referred = src.transactions_dimension.where(settled() & of_types(_types_with("disbursement"))).select(
        compact_key("txndetailsid").alias("detail"), "transactionreference").distinct()
    disbursed = with_disbursement(referred, src, "inner").withColumnRenamed("transactionreference", "reference")
    return lines.unionByName(disbursed, allowMissingColumns=True).where("detail is not null")


def _with_all_lookups(rows: DataFrame, src: PaymentSources, now: datetime) -> DataFrame:
    """What any rule looks up. Rows may repeat for matches that their own rule ignores."""
    details = payment_details(src)
    # Only the detail id is a join key: the rows are partitioned by it already.
    belongs = F.when(F.col("reference").isNull(), of_types(_types_with("bank lines"))).otherwise(
        of_types(_types_with("disbursement")) & (F.col("reference") == F.col("transactionreference")))
    rows = rows.join(details, (F.col(DETAIL_KEY) == F.col("detail")) & belongs, "left")
    prices = src.txn_proc_cost_table.where(F.col("transactiontype").isin(*_types_with("bank lines")))
    tariffs = src.meeza_cost.where(F.col("transactiontype").isin(*_types_with("tariff")))
    return with_tariff(with_price(rows, src.replace(txn_proc_cost_table=prices), now),
                       src.replace(meeza_cost=tariffs), "left")


def _ledger_entry(name: str) -> Column:
    """A row's entry in a ledger: its totals, and its other measures as text; NULL if no rule prices it."""
    rules, totals = LEDGERS[name]
    values = merged_measures(rules)
    others = [(values[m.name] + F.lit(0.0) if m.type == "double" else values[m.name]).cast("string")
              for m in rules[0].layout if m.name not in totals]
    free = tuple(r for r in rules if not r.needs_tariff)
    bound = tuple(r for r in rules if r.needs_tariff)
    priced = priced_by(free) | (priced_by(bound) & F.col("has_tariff")) if bound else priced_by(free)
    return F.when(priced, F.struct(F.lit(name).alias("ledger"), values[totals[0]].alias("before_vat"),
                                   values[totals[1]].alias("after_vat"), F.array(*others).alias("others")))


def totals_by_detail(src: PaymentSources, now: datetime, only: DataFrame | None = None) -> DataFrame:
    """Per key of a detail id, the arrays ``cost`` and ``revenue`` of distinct totals, each with its number of ledger rows.

    A digest stands for the whole transaction row when repeated rows are
    removed. All steps after the first shuffle keep its partitioning. ``only``
    holds the distinct keys that are asked for (all by default). References and
    creation times are only moved for types whose lookups need them.
    """
    txns = src.transactions_dimension.select(*TXN_COLUMNS)
    needed = {c: F.when(of_types(_types_with(lookup)), F.col(c)) for c, lookup in (
        ("transactionreference", "disbursement"), ("transaction_createdat_local", "bank lines"))}
    rows = (txns.where(priced_by((*COST_RULES, *REVENUE_RULES)) & F.col("txndetailsid").isNotNull())
            .select("*", compact_key("txndetailsid").alias(DETAIL_KEY), row_digest(txns).alias("digest"))
            .withColumns(needed).repartition(DETAIL_KEY))
    if only is not None:
        # An inner join: Spark would move a semi-join below the digest and shuffle the whole rows for it.
        rows = rows.join(only, DETAIL_KEY)
    entries = F.array(*[_ledger_entry(name) for name in LEDGERS])
    counted = (_with_all_lookups(rows, src, now).select(DETAIL_KEY, "digest", F.explode(entries).alias("entry"))
               .where("entry is not null").select(DETAIL_KEY, "digest", "entry.*").distinct()
               .groupBy(DETAIL_KEY, "ledger", "before_vat", "after_vat").agg(F.count(F.lit(1)).alias("n")))
    return counted.groupBy(DETAIL_KEY).agg(*[
        F.collect_list(F.when(F.col("ledger") == name, F.struct("before_vat", "after_vat", "n"))).alias(name)
        for name in LEDGERS])


def with_ledger_totals(rows: DataFrame, src: PaymentSources, now: datetime, only: DataFrame | None = None) -> DataFrame:
    """Each row with every combination of the cost and revenue totals of its ``txndetailsid``.

    ``cost_rows`` and ``revenue_rows`` say how many ledger rows have these
    totals; they are NULL, like the totals, where a ledger has none. Rows may
    carry the ``detail_key`` of their ``txndetailsid`` instead of it. ``only``
    holds the distinct keys of the rows, if they are few.
    """
    keyed = rows if DETAIL_KEY in rows.columns else rows.withColumn(DETAIL_KEY, compact_key("txndetailsid"))
    out = keyed.join(totals_by_detail(src, now, only), DETAIL_KEY, "left").drop(DETAIL_KEY)
    for name, (_, totals) in LEDGERS.items():
        others = [c for c in out.columns if c != name]
        out = out.select(*others, F.explode_outer(name).alias("_entry")).select(
            *others, F.col("_entry.before_vat").alias(totals[0]), F.col("_entry.after_vat").alias(totals[1]),
            F.col("_entry.n").alias(f"{name}_rows"))
    return out
