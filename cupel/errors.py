"""Exception types that callers can handle separately."""


class CupelError(Exception):
    """Base class for all Cupel exceptions."""


class PreflightError(CupelError):
    """A run cannot start. Nothing has been written."""


class LimitExceededError(CupelError):
    """A size limit was exceeded, such as the maximum number of columns in a table."""


class QualityError(CupelError):
    """New data failed a quality check, so the published table was left unchanged."""


class LoadError(CupelError):
    """At least one table in a run failed to load."""
