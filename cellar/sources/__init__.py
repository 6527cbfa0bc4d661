"""Readers and writers: laboratory tables, delivered text files, models, reports."""
