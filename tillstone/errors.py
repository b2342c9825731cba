"""Custom exceptions raised by Tillstone."""


class TillstoneError(Exception):
    """Base class for non-retryable errors caused by invalid data or requests."""


class UnknownBatchError(TillstoneError):
    """No batches have landed, or the requested batch ID does not exist."""


class IncompleteBatchError(TillstoneError):
    """A batch is missing at least one of the three feeds."""


class RefusedFileError(TillstoneError):
    """A file breaks its feed's schema, or would overwrite one that has already landed."""


class FailedChecksError(TillstoneError):
    """A table failed the data quality checks required for publishing."""
