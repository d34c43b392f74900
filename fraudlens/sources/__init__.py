"""Readers and writers: lake tables, message captures, slices, snapshots and streams."""
