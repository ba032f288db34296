"""Jobs applying single column expressions to every row of a source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.functions.clock import load_timestamp, minute_text, run_clock, time_text, utc_instant, wall_floor
from farthing.functions.money import num, to_cents, to_money
from farthing.functions.text import joined_text, json_member_text, surrogate_key
from farthing.sources.tables import read_source


def _td(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, "transactions_dimension", source_dir)


def fn_coalesce(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pricing defaults: zero for missing fees, empty text for a missing key part."""
    return _td(spark, source_dir).select(
        "id",
        F.coalesce(F.col("interchange_amount"), F.lit(0.0)).alias("interchange_or_zero"),
        F.coalesce(F.col("service_fees"), F.lit(0.0)).alias("service_fees_or_zero"),
        F.coalesce(F.col("walletdetailsid"), F.lit("")).alias("wallet_or_empty"),
    )


def fn_cast_double(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank payment header fee text read as numbers (bad text fails the query)."""
    return read_source(spark, "bankpayments", source_dir).select(
        "bankpaymentid", num("discount").alias("discount"), num("vat").alias("vat"),
        num("fees_aibyte_transform").alias("fees"))


def fn_cast_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interchange and service fees in cents, as a pricing rule rounds them."""
    return _td(spark, source_dir).select(
        "id", to_cents("interchange_amount").alias("interchange_cents"),
        to_cents("service_fees").alias("service_cents"))


def fn_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee arithmetic; a NULL operand gives NULL."""
    return _td(spark, source_dir).select(
        "id",
        (F.col("interchange_amount") + F.col("service_fees")).alias("fee_sum"),
        (F.col("service_fees") / F.lit(2)).alias("half_service"),
        (F.col("txn_amount") - F.col("service_fees")).alias("net"),
    )


def fn_round_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction amounts in cents, as the fact reports money."""
    return _td(spark, source_dir).select("id", to_money("txn_amount").alias("amount_cents"))


def fn_lower(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interchange action in lower case, spaces kept."""
    return _td(spark, source_dir).select("id", F.lower("interchangeaction").alias("action_lower"))


def fn_concat_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction, wallet and reference ids joined by '-', a missing part as empty text."""
    return _td(spark, source_dir).select(
        "id", joined_text("id", "walletdetailsid", "transactionreference").alias("key_text"))


# Fixed salt of the surrogate-key job, so its keys are reproducible.
SURROGATE_SALT = "run-1"


def fn_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """MD5 surrogate key of the salted, dash-joined transaction key parts."""
    return _td(spark, source_dir).select(
        "id", surrogate_key("id", "walletdetailsid", "transactionreference", salt=SURROGATE_SALT).alias("surrogate"))


def fn_json_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``clientId`` member of the JSON client details, as text."""
    return _td(spark, source_dir).select("id", json_member_text("clientdetails", "clientId").alias("client_ref"))


def fn_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dates of the created, modified and commit times (wall clock)."""
    return _td(spark, source_dir).select(
        "id", F.to_date("transaction_createdat_local").alias("created_date"),
        F.to_date("transaction_modifiedat_local").alias("modified_date"),
        F.to_date("transaction_commitat_local").alias("commit_date"))


def fn_time_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creation time as minute text (``HH:MM:00``) and as ``HH:MM:SS``."""
    return _td(spark, source_dir).select(
        "id", minute_text("transaction_createdat_local").alias("created_minute"),
        time_text("transaction_createdat_local").alias("created_time"))


def fn_cast_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wall-clock load times as UTC instants, and the empty-table floor as a timestamp."""
    return _td(spark, source_dir).select(
        "id", utc_instant("loaddate").alias("loaddate_instant"), wall_floor("1900-01-01").alias("floor_ts"))


def fn_load_timestamp(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Each transaction row's id with the run's load stamp: the UTC wall time plus three hours.

    The clock is read once; without one it is the present time.
    """
    stamp = load_timestamp(run_clock(now))
    return read_source(spark, "transactions_dimension", source_dir).select("id", stamp.alias("loaddate"))
