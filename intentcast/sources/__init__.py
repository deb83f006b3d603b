"""Readers and writers for input tables, CSV deliveries, score files and restartable outputs."""
