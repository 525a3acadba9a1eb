"""Incremental jobs over transaction lines as they are posted."""
