"""Errors raised by jobs, one per kind of refusal."""


class LarderError(Exception):
    """Base class of the library's own errors."""


class InvalidInput(LarderError):
    """The input breaks a rule of the operation (empty table, bad parameter, repeated key)."""


class NotFound(LarderError):
    """A run, model or row the operation needs does not exist."""


class Conflict(LarderError):
    """The write would repeat data that is already stored."""
