"""I/O for input tables, CSV files, persisted results and shared scratch space."""
