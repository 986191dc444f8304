"""Custom exceptions raised by keyloom jobs."""


class KeyloomError(Exception):
    """Base class for keyloom exceptions."""


class MalformedInputError(KeyloomError):
    """Raised in strict mode for input that would otherwise be skipped or quarantined."""


class ConvergenceError(KeyloomError):
    """Raised when an operator reaches its iteration limit; no partial result is returned."""


class UnsafeOutputError(KeyloomError):
    """Raised when an output path contains data that the job must not overwrite or append to."""


class MissingBatchError(KeyloomError):
    """Raised when a requested batch does not exist in a table."""


class UnknownOutputError(KeyloomError):
    """Raised when a directory lacks the metadata needed to read it as keyed records."""


class JobInterruptedError(KeyloomError):
    """Raised when a job is stopped mid-batch; the batch is retried when the job resumes."""
