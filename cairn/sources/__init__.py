"""Readers and writers: tables, text records, archives, keyed tables and wide-column cells."""
