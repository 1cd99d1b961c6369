"""Relational building blocks, one module per workload."""
