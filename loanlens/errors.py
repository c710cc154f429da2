"""Exceptions raised by loanlens jobs."""


class LoanlensError(Exception):
    """Base class for all library-specific errors."""


class MissingInputError(LoanlensError):
    """A source file or the output of an upstream job does not exist."""


class OutputExistsError(LoanlensError):
    """The output already exists and overwrite was not requested."""


class OutputOwnershipError(LoanlensError):
    """The output was not written by this stream, so the stream cannot determine where to resume."""


class DataQualityError(LoanlensError):
    """The data violates a constraint that downstream steps depend on."""


class SizeLimitExceededError(LoanlensError):
    """Data that must stay small, such as a list of model names, exceeds its size limit."""
