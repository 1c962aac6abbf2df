"""Readers for table dumps, decoded change logs and the landed change topic."""
