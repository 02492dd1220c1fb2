"""Persist the findings of a data quality check and report whether it passed."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwright.sources.outputs import save_result

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Findings:
    """The persisted result of a check. ``passed`` is true if ``rows`` is empty."""

    rows: DataFrame
    passed: bool


def write_findings(
    check_name: str, df: DataFrame, folder: str | None = None
) -> Findings:
    """Write a check's findings to the table ``check_name`` in ``folder``, which defaults to a new work folder."""
    saved_df = save_result(check_name, df, folder)
    passed = saved_df.isEmpty()
    if not passed:
        _logger.warning(
            "%s: there are findings, for example in %s",
            check_name,
            saved_df.inputFiles()[0],
        )
    return Findings(saved_df, passed)
