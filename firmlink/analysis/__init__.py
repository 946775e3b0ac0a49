"""Read-only analysis jobs: graph queries, ownership, careers, labour network and data quality."""
