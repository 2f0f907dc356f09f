"""Tiers that group deals by the sales performance of their owner, industry and region."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

TierRules = Mapping[str, Mapping[str, Sequence[str]]]
NO_TIER = "none"


def _build_segments(
    owners: Iterable[int], markets: Sequence[int]
) -> dict[str, list[str]]:
    return {
        "owner": [f"Owner_{number}" for number in owners],
        "industry": [f"Industry_{number}" for number in markets],
        "region": [f"Region_{number}" for number in markets],
    }


# Owner and market (industry and region) numbers for each tier, in order of precedence.
STANDARD_TIERS: TierRules = {
    "worst": _build_segments(owners=(6, 7, 8, 9, 10), markets=(4, 5, 6)),
    "normal": _build_segments(owners=(11, 12, 13, 14, 15), markets=(7, 8, 9, 10)),
    "best": _build_segments(owners=(1, 2, 3, 5), markets=(1, 2, 3)),
}


def segment_tier(rules: TierRules = STANDARD_TIERS) -> Column:
    """Return the first tier that matches any of the row's segment values, or ``none``."""
    matches = [
        when(col(column).isin(list(values)), tier)
        for tier, segments in rules.items()
        for column, values in segments.items()
    ]
    return coalesce(*matches, lit(NO_TIER))
