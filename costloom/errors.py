"""Exceptions that abort a job before it publishes any output."""

from __future__ import annotations

from collections.abc import Iterable


class DataQualityError(ValueError):
    """Raised when the data fails a required quality check."""


class MissingColumnsError(DataQualityError):
    """Raised when an input is missing required columns, listed in sorted order in ``columns``."""

    def __init__(self, dataset_label: str, columns: Iterable[str]) -> None:
        self.columns = sorted(columns)
        super().__init__(
            f"{dataset_label} lacks required columns: {', '.join(self.columns)}"
        )


def require_columns(
    present: Iterable[str], required: Iterable[str], dataset_label: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing."""
    missing = set(required).difference(present)
    if missing:
        raise MissingColumnsError(dataset_label, missing)
