"""Exception types that callers are expected to handle separately."""


class SettingsError(ValueError):
    """The job or source settings are invalid. Nothing was read or written."""


class InvalidCursorError(ValueError):
    """Some rows have a missing or invalid cursor, and the job is configured not to skip them."""


class StaleOffsetError(RuntimeError):
    """The commit was rejected because another writer committed after the ledger was read."""


class SourceChangedError(RuntimeError):
    """The source rows changed between a launch's count and its commit. Nothing was committed."""
