"""Shared utilities for corpus operators: array-backed text processing, skew-safe joins and connected components."""
