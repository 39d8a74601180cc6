"""Readers for raw feeds: landed Parquet tables and delivered CSV files."""

from ledgerline.sources.feeds import read_feed, read_landing_csv, read_typed_csv, shared_dir

__all__ = ["read_feed", "read_landing_csv", "read_typed_csv", "shared_dir"]
