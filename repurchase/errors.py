"""Custom exceptions raised by the jobs."""


class JobError(RuntimeError):
    """Base class for all errors raised by this library."""


class SettingsError(JobError):
    """A required setting is missing or invalid."""


class UnreadableInputError(JobError):
    """An input is missing, is unreadable or does not match the expected schema."""


class InvalidModelError(JobError):
    """A saved model cannot be used for scoring."""


class UnknownCustomerError(JobError):
    """The customer was not found in the mart."""


class OutputValidationError(JobError):
    """A job's output failed validation."""
