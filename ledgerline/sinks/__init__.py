"""Writers for published outputs: partitioned Parquet, CSV and quarantine CSV."""

from ledgerline.sinks.writers import (
    publish_csv,
    write_csv,
    write_partitioned_parquet,
    write_quarantine,
)

__all__ = ["publish_csv", "write_csv", "write_partitioned_parquet", "write_quarantine"]
