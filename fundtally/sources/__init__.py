"""Readers and writers: input tables, report folders, stored tables, exports and databases."""
