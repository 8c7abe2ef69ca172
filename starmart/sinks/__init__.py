"""Writers for files, catalog tables and relational databases, all safe to rerun."""
