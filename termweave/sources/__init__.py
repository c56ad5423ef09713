"""Readers and writers: tables, XML dump blocks, stage text files and offset files."""
