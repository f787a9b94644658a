"""Exceptions for user-actionable job failures."""


class MeterlakeError(Exception):
    """Base class for all meterlake errors."""


class MissingInputError(MeterlakeError, FileNotFoundError):
    """A delivery, dataset, report or model was not found at the given path."""


class SchemaError(MeterlakeError, ValueError):
    """A required trip column is missing, or a column has an unsupported type."""


class NotEnoughTripsError(MeterlakeError, ValueError):
    """There are too few eligible trips to fit a model."""


class DataLossError(MeterlakeError):
    """A copied dataset does not contain the rows that were written to it."""
