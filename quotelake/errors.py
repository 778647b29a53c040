"""Exceptions that jobs raise for expected failures."""


class QuotelakeError(RuntimeError):
    """Base class for quotelake errors. The CLI prints these without a traceback."""


class RunRefused(QuotelakeError):
    """The input was incomplete or invalid, so nothing was written or published."""


class ProviderError(QuotelakeError):
    """A provider request failed. The message never contains credentials."""


class ManifestNotReadyError(QuotelakeError):
    """A date has no valid completion manifest, so its batch must not be loaded."""


class StorageError(QuotelakeError):
    """There is no safe output location, a concurrent write conflicted, or files are corrupted."""
