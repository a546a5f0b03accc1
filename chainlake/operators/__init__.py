"""Generic table operators: first-row-per-key, merges, cursors, checks and sequence gaps."""
