"""Writers for CSV reports and mutable Parquet tables."""
