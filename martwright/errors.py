"""Exceptions that abort a job. None of them leaves a table partially updated."""


class WarehouseError(Exception):
    """Base class for errors raised explicitly by this library."""


class MissingInputError(WarehouseError):
    """A required input is missing or empty."""


class MissingTableError(WarehouseError):
    """A table was read before it was created."""


class ConstraintViolationError(WarehouseError):
    """Rows about to be committed violate a table constraint."""


class ConcurrentChange(WarehouseError):
    """Another writer modified the same table or took over the run before this change was committed."""


class RunInProgress(WarehouseError):
    """Another run is active in the warehouse."""


class ConvergenceError(WarehouseError):
    """An iterative fit stalled before reaching the required tolerance."""
