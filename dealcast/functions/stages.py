"""Derive a deal's status from its sales stage."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

WON, LOST, OPEN = "Won", "Lost", "Open"
FIRST_STAGE = "1. Marketing"


def is_closed(stage: str = "stage") -> Column:
    """True if the stage is exactly Won or Lost; never null."""
    value = col(stage)
    return value.isNotNull() & value.isin(WON, LOST)


def is_open(stage: str = "stage") -> Column:
    """True if the stage is neither Won nor Lost, including unknown and null stages."""
    return ~is_closed(stage)


def is_won(stage: str = "stage") -> Column:
    """True if the stage is exactly Won; never null."""
    return col(stage).eqNullSafe(WON)


def is_lost(stage: str = "stage") -> Column:
    """True if the stage is exactly Lost; never null."""
    return col(stage).eqNullSafe(LOST)


def simplify_stage(stage: str = "stage") -> Column:
    """Map a stage to Won, Lost or Open."""
    return when(is_closed(stage), col(stage)).otherwise(OPEN)
