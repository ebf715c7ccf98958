"""Readers and writers: tables, CSV, zip archives, listing pages and text files."""
