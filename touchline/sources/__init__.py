"""Declared source schemas and typed readers."""
