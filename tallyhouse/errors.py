"""Exceptions that callers can handle."""


class SchemaError(ValueError):
    """A table's columns do not match its declared schema."""


class TableExistsError(FileExistsError):
    """The write target already exists. Existing data is never overwritten."""


class IntegrityError(RuntimeError):
    """Output tables failed a required integrity check."""
