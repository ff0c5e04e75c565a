"""Exceptions that fail a job with an actionable error message."""


class FilmweldError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MissingSourceError(FilmweldError):
    """An input is missing, incomplete, or indistinguishable from the other input."""


class UnreadableSourceError(FilmweldError):
    """A source's header cannot be read, or its files have inconsistent columns."""


class OutdatedOutputError(FilmweldError):
    """A stored table is stale because its input files have been modified or deleted."""


class ExportError(FilmweldError):
    """A write finished without producing the expected files."""


class ConfigurationError(FilmweldError):
    """The Spark session is missing a required setting, or the job was given conflicting paths."""
