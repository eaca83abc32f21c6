"""DataFrame operators: extraction, table merges, graph walks, counts and rankings."""
