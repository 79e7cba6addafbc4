"""Declarative table schemas: columns, widths, lookup values and keys."""
