"""Errors that callers are expected to handle."""


class DriftwellError(Exception):
    """Base class for errors explicitly raised by this package."""


class TableNotFoundError(DriftwellError, LookupError):
    """The table does not exist."""


class SnapshotNotFoundError(DriftwellError, LookupError):
    """The snapshot was never committed, or has expired."""


class BatchParseError(DriftwellError, ValueError):
    """The batch contains a malformed file. Nothing was written."""


class EmptyBatchError(DriftwellError, ValueError):
    """The batch has no rows or no columns. Nothing was written."""


class SchemaConflictError(DriftwellError, ValueError):
    """The batch cannot match the table schema without dropping data or changing types. Nothing was written."""


class CommitFailedError(DriftwellError, RuntimeError):
    """A change could not be committed. The table is unchanged."""
