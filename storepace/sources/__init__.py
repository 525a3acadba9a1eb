"""Typed readers and writers for the planning source tables."""
