"""Writers: publishing tables, exporting results, registering external tables."""
