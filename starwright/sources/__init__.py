"""Readers and writers for CSV files, relational databases, warehouse tables and scratch storage."""
