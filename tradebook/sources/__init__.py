"""Readers and writers: landed tables, CSV exports, JDBC tables, stored journal snapshots and views."""
