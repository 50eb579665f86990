"""Exceptions that abort a job. None of them leaves partial output."""


class JobError(Exception):
    """Base class for job failures that the user can resolve."""


class ConfigurationError(JobError):
    """A required setting or key is missing."""


class UnknownTableError(JobError):
    """A required table has not been published by an upstream job."""


class RejectedRowsError(JobError):
    """Rows failed validation in a job that is not allowed to skip them."""


class ConcurrentWriteError(JobError):
    """A concurrent job committed first. The failed job can be retried."""
