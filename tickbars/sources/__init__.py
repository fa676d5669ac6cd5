"""Declared schemas, scans of page archives and tiers, and the tier store."""

from tickbars.sources.schemas import (
    PAGE_SCHEMA,
    REJECT_SCHEMA,
    SERIES_SCHEMA,
    SYMBOL_SCHEMA,
    TABLE_SCHEMAS,
    TEXT_PAGE_SCHEMA,
)
from tickbars.sources.archive import archive_pages, read_archive
from tickbars.sources.files import append_series, read_table, scan_pages, scan_tier
from tickbars.sources.jdbc import read_tier_jdbc, write_tier_jdbc
from tickbars.sources.store import TierStore

__all__ = [
    "PAGE_SCHEMA",
    "REJECT_SCHEMA",
    "SERIES_SCHEMA",
    "SYMBOL_SCHEMA",
    "TABLE_SCHEMAS",
    "TEXT_PAGE_SCHEMA",
    "TierStore",
    "append_series",
    "archive_pages",
    "read_archive",
    "read_table",
    "read_tier_jdbc",
    "scan_pages",
    "write_tier_jdbc",
]
