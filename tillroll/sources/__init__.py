"""Readers and writers: landed tables, CSV deliveries, stored tables and CSV exports."""
