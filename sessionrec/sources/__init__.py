"""Readers and writers: input tables, raw sessions, submission files and job folders."""
