"""I/O layer: table definitions, the target directory, CSV and SQLite extracts, and the live database."""
