"""Typed readers of the input tables and the CSV report writer."""
