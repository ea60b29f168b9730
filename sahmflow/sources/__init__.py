"""Readers and writers: daily files, snapshots, databases, documents and the catalog."""
