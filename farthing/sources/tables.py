"""Named sources with required columns.

A source is read by name, either from a folder holding ``<name>.parquet`` or
from the session catalog. Each source declares the columns the fact job uses:
they must exist (a missing one fails the read, naming it), extra columns are
tolerated and dropped, and a declared type is enforced with a cast (a no-op
when the stored type already matches). Fee fields that the rules only read
through a numeric cast declare no type, so text or numbers are both accepted.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, _parse_datatype_string


class MissingColumnError(ValueError):
    """A source lacks a column its job needs."""


# Required columns of each source of the payments fact, in output order.
# ``None`` as the type means "as stored" (fee text or numbers).
TRANSACTION_COLUMNS: list[tuple[str, str | None]] = [
    ("id", "string"),
    ("txndetailsid", "string"),
    ("transactionreference", "string"),
    ("walletdetailsid", "string"),
    ("clientdetails", "string"),
    ("txntype", "string"),
    ("transactionstatus", "string"),
    ("transactiondomain", "string"),
    ("interchangeaction", "string"),
    ("interchange_amount", "double"),
    ("service_fees", "double"),
    ("hasservicefees", "boolean"),
    ("isreversedflag", "boolean"),
    ("txn_amount", "double"),
    ("narration", "string"),
    ("transaction_createdat_local", "timestamp_ntz"),
    ("transaction_modifiedat_local", "timestamp_ntz"),
    ("transaction_commitat_local", "timestamp_ntz"),
    ("loaddate", "timestamp_ntz"),
]

REQUIRED_COLUMNS: dict[str, list[tuple[str, str | None]]] = {
    "transactions_dimension": TRANSACTION_COLUMNS,
    "wallets_dimension": [
        ("id", "string"), ("walletid", "string"), ("walletnumber", "string"),
        ("profileid", "string"), ("partnerid", "string"), ("currentflag", "boolean"),
    ],
    "employees_dimension": [
        ("id", "string"), ("employee_mobile", "string"),
        ("employee_createdat_local", "timestamp_ntz"), ("employee_deletedat_local", "timestamp_ntz"),
        ("currentflag", "boolean"),
    ],
    "clients_dimension": [("id", "string"), ("clientid", "string"), ("currentflag", "boolean")],
    "profiles_dimension": [
        ("id", "string"), ("walletprofileid", "string"), ("partnerid", "string"), ("currentflag", "boolean"),
    ],
    "meeza_cost": [
        ("id", "string"), ("transactiontype", "string"), ("transactiondomain", "string"),
        ("amount", "double"), ("vat", "double"),
    ],
    "txn_proc_cost_table": [
        ("id", "string"), ("transactiontype", "string"), ("entity", "string"), ("protocol", "string"),
        ("price", "double"), ("createdat", "timestamp_ntz"), ("endedat", "timestamp_ntz"),
    ],
    "bankpaymenttransactions": [
        ("id", "string"), ("originaltransactionid", "string"), ("bankpaymentid", "string"),
        ("corepayfees", None), ("axisfees_aibyte_transform", None),
    ],
    "bankpayments": [
        ("bankpaymentid", "string"), ("discount", None), ("vat", None), ("fees_aibyte_transform", None),
    ],
    "disbursementtransactions": [
        ("id", "string"), ("wallettransactionreference", "string"),
        ("employeefeesdiscount", None), ("transactionfeesdiscount_aibyte_transform", None),
        ("employeefeesvat_aibyte_transform", None), ("transactionfeesvat_aibyte_transform", None),
        ("employeefees", None), ("fees_aibyte_transform", None),
    ],
    "date_dimension": [("date_id", "int"), ("full_date", "date")],
    "time_dimension": [("time_id", "int"), ("full_time", "string")],
}


def source_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def _raw(spark: SparkSession, table: str, base: str | None) -> DataFrame:
    if base is None:
        return spark.table(table)
    return spark.read.parquet(source_path(base, table))


def check_columns(schema: StructType, table: str, columns: list[tuple[str, str | None]]) -> None:
    """Fail, naming the first missing column, if ``schema`` lacks a required one."""
    present = set(schema.fieldNames())
    for name, _ in columns:
        if name not in present:
            raise MissingColumnError(f"source {table!r} is missing required column {name!r}")


def conform_columns(df: DataFrame, table: str, columns: list[tuple[str, str | None]]) -> DataFrame:
    """Select the required columns in order, casting those with a declared type."""
    check_columns(df.schema, table, columns)
    current = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, type_name in columns:
        if type_name is None:
            out.append(F.col(name))
            continue
        wanted: DataType = _parse_datatype_string(type_name)
        out.append(F.col(name) if current[name] == wanted else F.col(name).cast(wanted).alias(name))
    return df.select(*out)


def read_source(spark: SparkSession, table: str, base: str | None = None,
                columns: list[tuple[str, str | None]] | None = None) -> DataFrame:
    """Read a named source with its required columns (or all columns if none are declared)."""
    df = _raw(spark, table, base)
    spec = REQUIRED_COLUMNS.get(table) if columns is None else columns
    if spec is None:
        return df
    return conform_columns(df, table, spec)


@dataclass(frozen=True)
class PaymentSources:
    """The twelve sources of the payments fact, each with its required columns."""

    transactions_dimension: DataFrame
    wallets_dimension: DataFrame
    employees_dimension: DataFrame
    clients_dimension: DataFrame
    profiles_dimension: DataFrame
    meeza_cost: DataFrame
    txn_proc_cost_table: DataFrame
    bankpaymenttransactions: DataFrame
    bankpayments: DataFrame
    disbursementtransactions: DataFrame
    date_dimension: DataFrame
    time_dimension: DataFrame

    def replace(self, **changes: DataFrame) -> "PaymentSources":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return PaymentSources(**values)


def read_payment_sources(spark: SparkSession, base: str | None = None) -> PaymentSources:
    """Read all twelve sources, checking every required column before any work.

    Only schemas are read here (Parquet footers or catalog metadata); no job runs.
    """
    frames = {}
    for table, spec in REQUIRED_COLUMNS.items():
        raw = _raw(spark, table, base)
        check_columns(raw.schema, table, spec)
        frames[table] = raw
    return PaymentSources(**{t: conform_columns(df, t, REQUIRED_COLUMNS[t]) for t, df in frames.items()})


def sources_from_frames(frames: dict[str, DataFrame]) -> PaymentSources:
    """Sources from in-memory frames (such as hand-built test rows), with the same checks."""
    for table, spec in REQUIRED_COLUMNS.items():
        if table not in frames:
            raise MissingColumnError(f"source {table!r} is missing")
        check_columns(frames[table].schema, table, spec)
    return PaymentSources(**{t: conform_columns(frames[t], t, REQUIRED_COLUMNS[t]) for t in REQUIRED_COLUMNS})
