"""File I/O: incoming CSV files, stored tables and exports."""
