"""Exception types that callers are expected to handle separately."""


class SchemaError(ValueError):
    """Raised when a table or report is missing columns that a job requires."""


class UsageError(ValueError):
    """Raised for invalid job arguments, such as a window that ends before it starts."""


class SettingsError(UsageError):
    """Raised when a setting that a command requires is missing or invalid."""


def format_error_message(error: BaseException) -> str:
    """Return the error message without the JVM stack trace that Spark appends to it."""
    return " ".join(str(error).splitlines()[:2]) or type(error).__name__
