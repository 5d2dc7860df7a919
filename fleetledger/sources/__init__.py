"""Data I/O: table schemas, file formats, the catalog, scratch storage and incremental batch tables."""
