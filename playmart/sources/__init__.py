"""Sources: the stored log and catalog tables, and the raw JSON drops."""
