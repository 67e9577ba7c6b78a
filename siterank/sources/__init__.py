"""Input table schemas, readers and writers."""
