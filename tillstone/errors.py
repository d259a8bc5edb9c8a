"""Errors that stop a job before it publishes anything."""


class JobError(Exception):
    """Base class for errors that a user can fix without a stack trace."""


class DataQualityError(JobError):
    """Raised when data fails a quality check or violates a declared constraint."""


class MissingColumnsError(JobError, ValueError):
    """Raised when an input is missing one or more required columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"no column found for: {', '.join(missing)}")
        self.missing = missing


class ConcurrentPublishError(JobError):
    """Raised when another job publishes to the same folder while this one is running."""
