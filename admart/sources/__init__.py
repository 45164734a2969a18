"""Typed scans of the raw tables, catalog-managed stored tables and writers."""
