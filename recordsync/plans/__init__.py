"""Plans for range partitioning on a field."""
