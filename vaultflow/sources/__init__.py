"""Readers and writers: the source dump, the change-message log, snapshots and JDBC."""
