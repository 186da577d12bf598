"""Exceptions that abort a job."""


class JobError(RuntimeError):
    """Base exception for jobs that cannot produce a meaningful result."""


class SettingsError(JobError, ValueError):
    """A parameter or session setting is missing or out of range."""


class MissingInputError(JobError):
    """An input is missing, is empty or lacks a required column."""


class InvalidSplitError(JobError):
    """The train/validation/test split cannot be used for evaluation."""
