"""Sources: raw export tables, CSV ingestion and tenant-scoped reads."""
