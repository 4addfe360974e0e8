"""Exceptions raised by loads."""


class LoadError(Exception):
    """Base class for this library's exceptions."""


class MappingError(LoadError, ValueError):
    """Source columns cannot be mapped to a target name or type."""


class SchemaMismatchError(LoadError, ValueError):
    """The schema of a load does not match the target table."""


class WatermarkError(LoadError, ValueError):
    """The watermarks of an extract are missing, incomplete or cannot be bound."""


class MalformedFileError(LoadError, ValueError):
    """A file cannot be parsed into records."""


class UnmanagedTableError(LoadError):
    """A load would overwrite or append to a table that this library did not create."""


class ServiceError(LoadError):
    """A remote service returned an error response."""


class AuthenticationError(ServiceError):
    """A remote service rejected the credentials."""
