"""Readers and writers: declared table schemas, files, archives and sinks."""
