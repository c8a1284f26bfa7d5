"""DataFrame operators: ranking, chunking, rendering, statements, profiles."""
