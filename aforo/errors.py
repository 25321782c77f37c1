"""Exceptions that jobs raise to their callers."""


class JobError(Exception):
    """Base class for job failures that the user can act on."""


class MissingInputError(JobError):
    """A required table, view or column does not exist."""


class EmptyInputError(JobError):
    """The input contains no usable data, so the output was left unchanged."""


class DataValidationError(JobError):
    """Data failed an enforced validation rule or a post-write integrity check."""
