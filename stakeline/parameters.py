"""The sixteen tunable parameters used to compute features and labels."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path

# Values that a nightly run writes to the threshold table unless overridden.
SHIPPED_THRESHOLDS = {
    "stable_b_gap_threshold": 2,
    "stable_r_gap_threshold": 5,
    "lost_b_gap_threshold": 14,
    "lost_r_gap_threshold": 25,
    "bet_drop_short_days": 5,
    "bet_drop_long_days": 28,
    "bet_drop_threshold": 0.55,
    "rech_drop_threshold": 0.5,
    "wd_short_days": 7,
    "wd_long_days": 28,
    "wd_rate_short_threshold": 0.75,
    "wd_rate_long_threshold": 0.75,
    "p_short_days": 7,
    "p_long_days": 28,
    "pay_friction_fail_rate_threshold": 0.6,
    "pay_friction_short_days": 1,
    "pay_friction_long_days": 3,
}


@dataclass(frozen=True)
class Parameters:
    """Label thresholds and window lengths. Field names match the keys in the threshold table.

    The defaults apply to keys missing from the table and differ from :data:`SHIPPED_PARAMETERS`.
    """

    stable_b_gap_threshold: float = 2
    stable_r_gap_threshold: float = 5
    lost_b_gap_threshold: float = 5
    lost_r_gap_threshold: float = 10
    bet_drop_short_days: int = 7
    bet_drop_long_days: int = 30
    bet_drop_threshold: float = 0.6
    rech_drop_threshold: float = 0.6
    wd_short_days: int = 7
    wd_long_days: int = 30
    wd_rate_long_threshold: float = 0.8
    p_short_days: int = 7
    p_long_days: int = 30
    pay_friction_fail_rate_threshold: float = 0.5
    pay_friction_short_days: int = 1
    pay_friction_long_days: int = 3

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def from_thresholds(cls, values: Mapping[str, float | None]) -> Parameters:
        """Build parameters from known keys with non-null values. Window lengths round half to even, to whole days."""
        overrides = {}
        for name in cls.names():
            value = values.get(name)
            if value is None:
                continue
            if not name.endswith("_days"):
                overrides[name] = value
            elif math.isfinite(value):
                overrides[name] = round(value)
        return cls(**overrides)


SHIPPED_PARAMETERS = Parameters.from_thresholds(SHIPPED_THRESHOLDS)


def read_thresholds(path: str) -> dict[str, float]:
    """Return the shipped thresholds with overrides from a file of ``key: value`` or ``key = value`` lines.

    ``#`` comments and a ``thresholds:`` header are ignored, so flat YAML files are also supported.
    """
    lines = (
        line.partition("#")[0].strip()
        for line in Path(path).read_text(encoding="utf-8-sig").splitlines()
    )
    settings = (
        re.split(r"\s*[:=]\s*", line)
        for line in lines
        if line not in ("", "thresholds:")
    )
    overrides = {key: float(value) for key, value in settings}
    if unknown_keys := sorted(overrides.keys() - SHIPPED_THRESHOLDS.keys()):
        raise ValueError(f"{path} sets unknown thresholds: {', '.join(unknown_keys)}")
    return SHIPPED_THRESHOLDS | overrides
