"""Sources and sinks: raw CSV files, the Parquet session store, snapshots and sandboxes."""
