"""Typed readers of the panel tables."""
