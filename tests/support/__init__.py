"""Test helpers for building small tables, computing expected results and comparing query output."""
