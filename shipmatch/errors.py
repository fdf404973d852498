"""Custom exceptions raised by the jobs."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 5


class InvalidInputError(ValueError):
    """Raised in strict mode for invalid input that lenient mode would quarantine."""


def raise_if_invalid(invalid_df: DataFrame, message: str) -> None:
    """Raise ``InvalidInputError`` with a few example rows if ``invalid_df`` is not empty."""
    examples = [row.asDict() for row in invalid_df.take(MAX_ERROR_EXAMPLES)]
    if examples:
        raise InvalidInputError(f"{message}, for example {examples}")
