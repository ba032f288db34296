"""Sources (named tables with required columns) and snapshot-published tables."""

from farthing.sources.snapshots import (
    current_path,
    publish,
    published_versions,
    read_table,
    stage,
    table_exists,
    write_snapshot,
)
from farthing.sources.tables import (
    REQUIRED_COLUMNS,
    TRANSACTION_COLUMNS,
    MissingColumnError,
    PaymentSources,
    read_payment_sources,
    read_source,
    sources_from_frames,
)

__all__ = [
    "MissingColumnError",
    "PaymentSources",
    "REQUIRED_COLUMNS",
    "TRANSACTION_COLUMNS",
    "current_path",
    "publish",
    "published_versions",
    "read_payment_sources",
    "read_source",
    "read_table",
    "sources_from_frames",
    "stage",
    "table_exists",
    "write_snapshot",
]
