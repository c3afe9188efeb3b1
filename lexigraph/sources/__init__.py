"""Readers and writers: tables, line files, graph files, rank state and file listings."""
