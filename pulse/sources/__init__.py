"""Typed readers of the event tables, the JDBC reader and the report store."""
