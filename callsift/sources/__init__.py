"""Readers of the call tables and builders of tables from rows, columns or CSV drops."""
