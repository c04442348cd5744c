"""Exception types raised by this library."""


class PreparationError(Exception):
    """Base class. Jobs record these in their report instead of crashing."""


class PlanError(PreparationError):
    """A plan references an unknown stage or strategy, or one that is incompatible with its column."""


class InputError(PreparationError):
    """An input can't be read, or lacks the columns or types that the job requires."""


class ConvergenceError(PreparationError):
    """An iterative fit didn't converge to the requested tolerance."""


class RunStopped(PreparationError):
    """Raised by a listener to stop a resumable run."""
