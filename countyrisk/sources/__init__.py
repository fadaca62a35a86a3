"""Table scans, raw CSV ingest with a declared schema, rescued text and
lineage, and table sinks."""
