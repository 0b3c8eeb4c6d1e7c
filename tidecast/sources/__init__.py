"""Typed readers, validation, quarantine and writers for the input tables."""
