"""Multi-table jobs: export plans, whole exports, DDL and validation."""
