"""Exceptions raised by the library."""


class KeyloomError(Exception):
    """Base class for all errors that callers can handle."""


class TableNotFound(KeyloomError):
    """No keyed table exists at the given path."""


class SchemaMismatch(KeyloomError):
    """The key or value types of the entries do not match the table schema."""


class OutputExists(KeyloomError):
    """The output already exists and the job would have to overwrite it."""


class UnknownPlugin(KeyloomError):
    """No filter, converter or splitter is registered under the given name."""


class BadInput(KeyloomError):
    """A job running in strict mode encountered invalid input."""


class JobFailed(KeyloomError):
    """A job failed before completing its output; the original exception is chained as the cause."""
