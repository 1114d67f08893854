"""Readers and writers for the tables, text files and network files of a study."""
