"""Table sources, the server catalog, snapshots and reading dumps back."""
