"""Table and file readers, and writers that publish results atomically."""
