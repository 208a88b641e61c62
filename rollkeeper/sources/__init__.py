"""Data I/O: tables in any format, multi-table transactions, and sponsor feed files."""
