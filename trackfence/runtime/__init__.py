"""How jobs use the cluster: sessions, size limits, shared scratch space and concurrent actions."""
