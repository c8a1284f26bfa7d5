"""SQL dump file writers."""
