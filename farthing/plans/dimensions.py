"""Dimension keys of the payments fact.

Keys are resolved against the dimension versions current at load time:

* wallet: current versions with ``walletid = walletdetailsid``;
* profile: the current profile of that wallet, by profile and partner id
  (resolved on the wallet side, so transactions meet one pre-joined table);
* employee: current employees whose mobile is the wallet's number and who were
  employed at the transaction's creation, ends included (a NULL end never
  matches);
* client: current clients named by the ``clientId`` member of the JSON client
  details;
* date and time of the modified, created and commit times.

Every lookup is a left join: no match gives NULL, several matches several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farthing.functions.text import all_present, compact_key, json_member_text
from farthing.operators.lookups import (
    BROADCAST_MAX_BYTES,
    date_keys,
    frequent_values,
    lookup,
    lookup_current,
    lookup_valid_at,
    proven_small,
    time_keys,
)
from farthing.sources.tables import PaymentSources

ROLES = {
    "modified": "transaction_modifiedat_local",
    "created": "transaction_createdat_local",
    "commit": "transaction_commitat_local",
}
DATE_ROLES = {f"date_txn_{role}_key": ts for role, ts in ROLES.items()}
TIME_ROLES = {f"time_txn_{role}_key": ts for role, ts in ROLES.items()}
DATE_TIME_KEYS = [k for role in ROLES for k in (f"date_txn_{role}_key", f"time_txn_{role}_key")]
ENTITY_KEYS = ["wallet_key", "client_key", "employee_key", "profile_key"]


def current_wallets(src: PaymentSources, with_profile: bool = True) -> DataFrame:
    """Current wallet versions, with their current profile key when asked.

    Two current profiles of one (profile, partner) pair give two rows.
    """
    wallets = src.wallets_dimension.where(F.col("currentflag") == F.lit(True)).select(
        "walletid", F.col("id").alias("wallet_key"), "walletnumber", "profileid", "partnerid")
    if not with_profile:
        return wallets
    return lookup_current(wallets, src.profiles_dimension,
                          [("profileid", "walletprofileid"), ("partnerid", "partnerid")],
                          {"profile_key": "id"})


def with_wallet(df: DataFrame, src: PaymentSources, take_profile: bool = True) -> DataFrame:
    take = {"wallet_key": "wallet_key", "walletnumber": "walletnumber"}
    if take_profile:
        take["profile_key"] = "profile_key"
    return lookup(df, current_wallets(src, take_profile), [("walletdetailsid", "walletid")], take)


def current_employees(src: PaymentSources) -> DataFrame:
    return src.employees_dimension.where(F.col("currentflag") == F.lit(True))


def with_employee(df: DataFrame, src: PaymentSources) -> DataFrame:
    """Needs ``walletnumber`` and ``transaction_createdat_local`` on ``df``."""
    return lookup_valid_at(df, current_employees(src), [("walletnumber", "employee_mobile")], {"employee_key": "id"},
                           at="transaction_createdat_local", start="employee_createdat_local",
                           end="employee_deletedat_local", open_end=None)


def staffed_wallets(src: PaymentSources) -> DataFrame:
    """Current wallets with their profile key and, as an array, the periods in which an employee had their number.

    Employees meet the wallets here, so the transactions are joined only once.
    """
    periods = current_employees(src).where("employee_mobile is not null").groupBy("employee_mobile").agg(
        F.collect_list(F.struct(F.col("id").alias("employee"), F.col("employee_createdat_local").alias("start"),
                                F.col("employee_deletedat_local").alias("end"))).alias("employments"))
    return lookup(current_wallets(src), periods, [("walletnumber", "employee_mobile")], {"employments": "employments"})


def _with_staffed_wallet(rows: DataFrame, wallets: DataFrame) -> DataFrame:
    """``wallets`` have compact keys as their ``walletid``. Rows lose their ``walletdetailsid``."""
    others = [c for c in rows.columns if c != "walletdetailsid"]
    found = lookup(rows.select(*others, compact_key("walletdetailsid").alias("wallet")), wallets, [("wallet", "walletid")],
                   {c: c for c in ("wallet_key", "profile_key", "employments")})
    employed = F.filter("employments", lambda e: F.col("transaction_createdat_local").between(e["start"], e["end"]))
    return found.select(*others, "wallet_key", "profile_key",
                        F.explode_outer(F.transform(employed, lambda e: e["employee"])).alias("employee_key"))


# Share of all transactions above which a wallet is treated as hot.
HOT_WALLET_SHARE = 0.01


def with_wallet_and_employee(spine: DataFrame, src: PaymentSources,
                             hot_share: float | None = HOT_WALLET_SHARE,
                             broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Wallet, profile and employee keys, with busy wallets kept out of the shuffle.

    When the current wallets are proven small (measured in one job), they are
    broadcast whole: the join needs no shuffle, so no task can receive a busy
    wallet whole. Otherwise the join is shuffled, and a few wallets (a
    merchant, say) that carry a large share of all transactions would each
    land in a single task; their rows are routed instead to a broadcast join
    against just those wallets (measured before they are broadcast), while all
    other rows take the ordinary shuffled join. Every path computes exactly
    the same lookups. ``hot_share=None`` leaves skew to adaptive execution.
    """
    staffed = staffed_wallets(src)
    wallets = staffed.withColumn("walletid", compact_key("walletid"))
    small = proven_small(wallets, broadcast_bytes)
    if small is not None:
        return _with_staffed_wallet(spine, small)
    hot = frequent_values(spine, "walletdetailsid", hot_share) if hot_share is not None else []
    hot_wallets = proven_small(staffed.where(F.col("walletid").isin(*hot)).withColumn("walletid", compact_key("walletid"))) if hot else None
    if hot_wallets is None:
        return _with_staffed_wallet(spine, wallets)
    is_hot = F.col("walletdetailsid").isin(*hot)
    rest = spine.where(~is_hot | F.col("walletdetailsid").isNull())
    return _with_staffed_wallet(spine.where(is_hot), hot_wallets).unionByName(_with_staffed_wallet(rest, wallets))


def client_ref() -> F.Column:
    return json_member_text("clientdetails", "clientId")


def with_client(df: DataFrame, src: PaymentSources, ref: F.Column | None = None,
                broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Attach the current client, named by ``ref`` or else by the client details.

    Current clients that are proven small are broadcast, so that no transaction is shuffled for them. Otherwise rows
    without a client reference get a key of their own that no client has, so that the shuffle spreads them instead of
    sending all of them to one task.
    """
    ref = client_ref() if ref is None else ref
    clients = src.clients_dimension.where(F.col("currentflag") == F.lit(True)).select("id", "clientid")
    small = proven_small(clients, broadcast_bytes)
    if small is not None:
        return lookup(df, small, [(ref, "clientid")], {"client_key": "id"})
    spread = F.coalesce(ref, F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string")))
    return lookup(df, clients, [(spread, "clientid")], {"client_key": "id"})


def resolve_keys(spine: DataFrame, src: PaymentSources, hot_share: float | None = HOT_WALLET_SHARE,
                 broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The spine's rows with the ten dimension keys and ``is_employee`` added.

    ``spine`` must carry ``walletdetailsid``, ``clientdetails`` and the three
    transaction times; they are dropped from the result, other columns stay.
    The client details can be long and only the client's id is needed of them,
    so it is taken out before any shuffle. The shuffled joins run first; the fixed
    date and time dimensions are broadcast joins that keep the existing partitioning.
    """
    narrow = spine.withColumn("client_ref", client_ref()).drop("clientdetails")
    out = with_wallet_and_employee(narrow, src, hot_share, broadcast_bytes)
    out = with_client(out, src, F.col("client_ref"), broadcast_bytes)
    out = date_keys(out, src.date_dimension, DATE_ROLES)
    out = time_keys(out, src.time_dimension, TIME_ROLES)
    out = out.withColumn("is_employee", all_present("client_key", "employee_key"))
    return out.drop("client_ref", *ROLES.values())
