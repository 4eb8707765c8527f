"""Exceptions that callers can catch and handle."""


class EncoreError(Exception):
    """Base class for all input errors raised by this library."""


class SchemaError(EncoreError):
    """Raised when a column declared in the schema is missing or has the wrong data type."""


class MissingInputError(EncoreError):
    """Raised when an extract or the output of an upstream stage is missing."""


class MalformedFeedError(EncoreError):
    """Raised when a strict load encounters an unparseable timestamp."""


class InsufficientHistoryError(EncoreError):
    """Raised when there are too few seasons, customers or outcomes to train and evaluate a model."""
