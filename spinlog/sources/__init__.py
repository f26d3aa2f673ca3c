"""Readers: catalog tables, landed snapshot rows and raw library files."""
