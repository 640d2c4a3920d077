"""Writers for the raw log, staging, mart and processed zone."""
