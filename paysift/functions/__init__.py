"""Column-expression helpers: exact money arithmetic, timestamp-text parsing, Silver columns."""
