"""Exceptions and validation helpers that stop a job from running or committing its output."""

from pyspark.sql import DataFrame


class ConstraintViolation(Exception):
    """The input violates a data model constraint, so nothing was written.

    ``violations`` holds every offending row, for the caller to store or inspect.
    """

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


class MissingTable(KeyError):
    """A required table is missing from the store."""


class VerificationFailed(Exception):
    """A job's output failed verification and was not published."""


def raise_on_violations(violations: DataFrame, action: str) -> None:
    """Raise ``ConstraintViolation`` with an example row if ``violations`` is not empty."""
    example = violations.first()
    if example is not None:
        raise ConstraintViolation(
            f"{action} refused, for example: {example.asDict()}", violations
        )


def verify_equal(description: str, expected: int, actual: int) -> None:
    """Raise ``VerificationFailed`` if the two counts differ."""
    if expected != actual:
        raise VerificationFailed(f"{description}: expected {expected}, found {actual}")
