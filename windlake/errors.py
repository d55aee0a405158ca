"""Exceptions that callers are expected to handle."""


class WindlakeError(Exception):
    """Base class for windlake exceptions."""


class MissingTableError(WindlakeError, FileNotFoundError):
    """Raised when a table does not exist or its last write did not complete."""


class ProjectNotFoundError(WindlakeError, LookupError):
    """Raised when the warehouse has no fact rows for the requested project."""


class InvalidInputError(WindlakeError, ValueError):
    """Raised when an argument or input table is invalid."""


class ConfigurationError(WindlakeError, RuntimeError):
    """Raised when the Spark session is missing a setting that the job requires."""
