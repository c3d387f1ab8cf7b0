"""Exception types and the violation check used by all strict modes."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 20


class GridbookError(Exception):
    """Base class for all gridbook errors."""


class SpecError(GridbookError):
    """A table spec is invalid or conflicts with an existing table."""


class IntegrityError(GridbookError):
    """Data violates a constraint that the caller asked to enforce. ``violations`` holds every offending row."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def format_findings(findings: DataFrame, heading: str) -> str | None:
    """Format the first rows of ``findings`` as a message, or return None if it is empty."""
    examples = findings.take(MAX_ERROR_EXAMPLES + 1)
    lines = [
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in examples
    ]
    if len(lines) > MAX_ERROR_EXAMPLES:
        lines[-1] = "and more"
    return "\n  ".join([f"{heading}:", *lines]) if lines else None


def raise_on_violations(violations: DataFrame, heading: str) -> None:
    """Raise an ``IntegrityError`` with example rows if ``violations`` is not empty."""
    message = format_findings(violations, heading)
    if message:
        raise IntegrityError(message, violations)
