"""Incremental maintenance of derived tables from streamed or late-arriving input."""
