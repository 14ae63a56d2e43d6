"""Readers and writers for text folders, input tables and the published table store."""
