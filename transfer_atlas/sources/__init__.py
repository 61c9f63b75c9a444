"""Readers and writers for input tables, CSV deliveries and run outputs."""
