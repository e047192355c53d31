"""Readers and writers for dumps, graphs, reports and tables."""
