"""Small hand-built source tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farthing.sources.tables import PaymentSources, sources_from_frames

SCHEMAS = {
    "transactions_dimension": (
        "id string, txndetailsid string, transactionreference string, walletdetailsid string, "
        "clientdetails string, txntype string, transactionstatus string, transactiondomain string, "
        "interchangeaction string, interchange_amount double, service_fees double, hasservicefees boolean, "
        "isreversedflag boolean, txn_amount double, narration string, transaction_createdat_local timestamp_ntz, "
        "transaction_modifiedat_local timestamp_ntz, transaction_commitat_local timestamp_ntz, "
        "loaddate timestamp_ntz"),
    "wallets_dimension": "id string, walletid string, walletnumber string, profileid string, partnerid string, "
                         "currentflag boolean",
    "employees_dimension": "id string, employee_mobile string, employee_createdat_local timestamp_ntz, "
                           "employee_deletedat_local timestamp_ntz, currentflag boolean",
    "clients_dimension": "id string, clientid string, currentflag boolean",
    "profiles_dimension": "id string, walletprofileid string, partnerid string, currentflag boolean",
    "meeza_cost": "id string, transactiontype string, transactiondomain string, amount double, vat double",
    "txn_proc_cost_table": "id string, transactiontype string, entity string, protocol string, price double, "
                           "createdat timestamp_ntz, endedat timestamp_ntz",
    "bankpaymenttransactions": "id string, originaltransactionid string, bankpaymentid string, corepayfees string, "
                               "axisfees_aibyte_transform string",
    "bankpayments": "bankpaymentid string, discount string, vat string, fees_aibyte_transform string",
    "disbursementtransactions": "id string, wallettransactionreference string, employeefeesdiscount string, "
                                "transactionfeesdiscount_aibyte_transform string, "
                                "employeefeesvat_aibyte_transform string, transactionfeesvat_aibyte_transform string, "
                                "employeefees string, fees_aibyte_transform string",
    "date_dimension": "date_id bigint, full_date date",
    "time_dimension": "time_id bigint, full_time string",
}

CREATED = datetime(2024, 1, 10, 13, 14, 59, 900000)


def txn(id_: str, txntype: str, **values) -> dict:
    """A settled, not reversed transaction row with its own detail id and reference; values override."""
    row = {
        "id": id_, "txndetailsid": f"D-{id_}", "transactionreference": f"R-{id_}", "walletdetailsid": None,
        "clientdetails": None, "txntype": f"TransactionTypes_{txntype}",
        "transactionstatus": "TransactionStatus_POSTED", "transactiondomain": "TransactionDomains_ON_US",
        "interchangeaction": None, "interchange_amount": None, "service_fees": None, "hasservicefees": None,
        "isreversedflag": False, "txn_amount": None, "narration": "made-up test row",
        "transaction_createdat_local": CREATED, "transaction_modifiedat_local": CREATED,
        "transaction_commitat_local": CREATED, "loaddate": datetime(2024, 1, 11),
    }
    row.update(values)
    return row


def frame(spark: SparkSession, table: str, rows: list[dict] | list[tuple]) -> DataFrame:
    schema = SCHEMAS[table]
    names = [f.split(" ")[0] for f in schema.split(", ")]
    data = [tuple(r[n] for n in names) if isinstance(r, dict) else r for r in rows]
    return spark.createDataFrame(data, schema)


def calendar(days: int = 40) -> list[tuple]:
    out = []
    for i in range(days):
        day = date.fromordinal(date(2024, 1, 1).toordinal() + i)
        out.append((int(day.strftime("%Y%m%d")), day))
    return out


def minutes() -> list[tuple]:
    return [(h * 10000 + m * 100, f"{h:02d}:{m:02d}:00") for h in range(24) for m in range(60)]


def sources(spark: SparkSession, **tables: list) -> PaymentSources:
    """Sources with the given rows; tables not given are empty, except a January 2024 calendar and all minutes."""
    defaults = {"date_dimension": calendar(), "time_dimension": minutes()}
    frames = {t: frame(spark, t, tables.get(t, defaults.get(t, []))) for t in SCHEMAS}
    return sources_from_frames(frames)


def folder(spark: SparkSession, path: str, **tables: list) -> str:
    """``sources`` written as Parquet tables below ``path``, for jobs that read a folder."""
    src = sources(spark, **tables)
    for t in SCHEMAS:
        getattr(src, t).write.mode("errorifexists").parquet(f"{path}/{t}.parquet")
    return str(path)
