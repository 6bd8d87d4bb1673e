"""Exception types that callers can handle separately."""


class EdgemateError(Exception):
    """Base class for edgemate exceptions."""


class BadLinesError(EdgemateError):
    """Raised in strict mode when a line is neither blank nor a pair of ids."""


class InvalidMatchingError(EdgemateError):
    """Raised when a matching required by a job fails verification."""


class GraphTooLargeError(EdgemateError):
    """Raised when a graph exceeds the exact solver's size limit."""
