"""Validation and normalisation presets of the two pipelines.

The streaming pipeline and the batch lake compute the same statistic with
slightly different rules; each rule set is one frozen preset so that a job
states which one it follows and tests can exercise both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text that stands for "no medal" in the medal column, compared after trimming
# spaces and ignoring case.
STREAM_NULL_TOKENS = ("na", "none", "null")
BATCH_NULL_TOKENS = ("na", "nan", "none", "null")

# Value that replaces a missing medal.
NO_MEDAL = "No medal"

# Plausible body measurement ranges of the batch lake, bounds included.
HEIGHT_RANGE = (100.0, 250.0)
WEIGHT_RANGE = (30.0, 250.0)

# Group keys of the enriched statistics, in output order.
GROUP_KEYS = ("sport", "medal", "sex", "country_noc")

# Decimal places of the published averages.
AVG_PLACES = 2


@dataclass(frozen=True)
class Rules:
    """One pipeline's rule set.

    measure_rule: "digits" keeps plain non-negative decimal text (stream side),
    "decimal" parses signed decimal numbers with exponent and applies ranges
    (batch side).
    """

    name: str
    null_tokens: tuple[str, ...]
    measure_rule: str
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    require_sport: bool = False
    no_medal: str = NO_MEDAL
    places: int = AVG_PLACES


STREAM = Rules(
    name="stream",
    null_tokens=STREAM_NULL_TOKENS,
    measure_rule="digits",
    ranges={},
    require_sport=True,
)

BATCH = Rules(
    name="batch",
    null_tokens=BATCH_NULL_TOKENS,
    measure_rule="decimal",
    ranges={"height": HEIGHT_RANGE, "weight": WEIGHT_RANGE},
    require_sport=False,
)
