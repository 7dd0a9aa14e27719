"""Exceptions that callers may want to handle separately."""


class ModelError(ValueError):
    """The model is internally inconsistent or conflicts with its table schemas."""


class KeyConflictError(ValueError):
    """A key that must be unique occurs in multiple rows."""


class UnencodableTextError(ValueError):
    """Text cannot be written in the requested encoding."""


class IncompleteTableError(FileNotFoundError):
    """A table is still being written, or its last write failed."""


class ServiceError(RuntimeError):
    """A paginated API rejected authentication or returned no usable first page."""
