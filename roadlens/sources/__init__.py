"""Readers and writers at the edges of the jobs: landed tables, CSV exports, topics and the crash store."""
