"""Readers and writers: raw dumps in, typed tables and exports out."""
