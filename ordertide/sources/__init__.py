"""Readers and writers at the edges of the jobs: tables, folders and the event topic."""
