"""Readers and writers for snapshots, the catalog, the event log and the speed index."""
