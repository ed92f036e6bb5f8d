"""Readers and writers: tables, framed topic records, landing, generator."""
