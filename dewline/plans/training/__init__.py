"""Jobs that train, compare and apply the three models."""
