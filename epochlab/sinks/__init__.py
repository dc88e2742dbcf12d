"""Non-destructive writers for tables and per-epoch files."""
