"""Point-of-sale data on Spark: load and normalise a wide sales log, apply audited changes and build reports."""

from tillwright.errors import ConstraintViolation, MissingTable, VerificationFailed
from tillwright.session import build_session
from tillwright.sources.store import Store

__all__ = [
    "ConstraintViolation",
    "MissingTable",
    "Store",
    "VerificationFailed",
    "build_session",
]
