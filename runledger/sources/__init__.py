"""Readers of the run log and the stores, and writers of date-partitioned tables."""
