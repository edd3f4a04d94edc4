"""Readers and writers: landed tables, text files, XML and JSON feeds."""
