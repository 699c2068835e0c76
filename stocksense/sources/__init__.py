"""Readers of tables, fixed-width text files and message streams."""
