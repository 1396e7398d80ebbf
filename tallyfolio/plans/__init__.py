"""Jobs that modify a book: reconciliation, claim ingestion, reloads, migration and maintenance."""
