"""Reusable DataFrame operators: lookups, ledgers, contracts and loading."""

from farthing.operators.contracts import (
    ContractError,
    ForeignKey,
    assert_same_schema,
    cardinality_violations,
    conform,
    contract_report,
    duplicate_keys,
    null_violations,
    orphans,
    schema_change_frame,
    schema_changes,
)
from farthing.operators.ledger import Measure, union_distinct, with_measures
from farthing.operators.loading import (
    high_watermark,
    high_watermark_value,
    newer_than,
    upsert,
    upsert_table,
)
from farthing.operators.lookups import (
    date_keys,
    frame_bytes,
    lookup,
    lookup_current,
    lookup_valid_at,
    mark_broadcastable,
    time_keys,
)

__all__ = [
    "ContractError",
    "ForeignKey",
    "Measure",
    "assert_same_schema",
    "cardinality_violations",
    "conform",
    "contract_report",
    "date_keys",
    "duplicate_keys",
    "high_watermark",
    "high_watermark_value",
    "lookup",
    "lookup_current",
    "lookup_valid_at",
    "mark_broadcastable",
    "newer_than",
    "null_violations",
    "orphans",
    "schema_change_frame",
    "schema_changes",
    "time_keys",
    "union_distinct",
    "upsert",
    "upsert_table",
    "with_measures",
]
