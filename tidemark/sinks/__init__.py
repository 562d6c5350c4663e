"""Sinks that write chunks to individual folders, day-partitioned tables or merged tables."""
