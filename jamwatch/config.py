"""Tunable parameters of the congestion jobs.

Defaults are the production settings: 10-second tumbling windows, 5 seconds of
tolerated disorder, a look-back of one empty window, and the four ordered
grading rules.  Thresholds are kept as exact decimal text so that comparisons
can run on exact sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class WindowSpec:
    """Event-time windowing of readings."""

    window_ms: int = 10_000
    watermark_ms: int = 5_000
    # A previous window counts when it ended at most this long before the
    # current one starts (one empty window in between keeps it).
    max_gap_ms: int = 10_000
    # A segment's history is split over tasks by pieces of this length: whole
    # windows, and longer than a window and the gap together.
    piece_ms: int = 86_400_000


@dataclass(frozen=True)
class CongestionRules:
    """The four ordered grading rules; the first match wins, every test strict.

    R1: speed < severe_speed and vehicles > severe_vehicles          -> severe
    R2: speed < dense_speed and vehicles > dense_vehicles            -> severe
    R3: speed < risky_speed and vehicles > risky_vehicles            -> risky
    R4: prev > drop_prev_min and speed < drop_ratio * prev
        and speed > drop_speed_min and vehicles > drop_vehicles      -> risky
    otherwise                                                        -> normal
    """

    severe_speed: str = "20"
    severe_vehicles: str = "5"
    dense_speed: str = "30"
    dense_vehicles: str = "10"
    risky_speed: str = "30"
    risky_vehicles: str = "5"
    drop_prev_min: str = "30"
    drop_ratio: str = "0.7"
    drop_speed_min: str = "20"
    drop_vehicles: str = "5"
    # Flow is in vehicles per hour and each reading stands for one second.
    seconds_per_hour: int = 3600

    def ratio(self) -> Fraction:
        return Fraction(self.drop_ratio)


@dataclass(frozen=True)
class IntersectionRule:
    """An intersection window warns when mean speed < max_speed and vehicles > min_vehicles."""

    max_speed: str = "20"
    min_vehicles: int = 10


# Label carried by every intersection warning message ("congestion warning").
INTERSECTION_WARNING_LABEL = "拥堵预警"

# Keys every warning message must carry for the history consumer to accept it.
REQUIRED_WARNING_KEYS = (
    "segmentId",
    "grade",
    "avgSpeed",
    "totalVehicles",
    "windowStart",
    "windowEnd",
    "level",
)

# Column limits of the history table: VARCHAR(20) text and DECIMAL(10,2) measures.
HISTORY_TEXT_MAX = 20
HISTORY_DECIMAL = "decimal(10,2)"

DEFAULT_WINDOWS = WindowSpec()
DEFAULT_RULES = CongestionRules()
DEFAULT_INTERSECTION_RULE = IntersectionRule()
