"""Pipeline settings."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

DAY_MODES = ("calendar", "elapsed")

# Names accepted in a transform chain, with whether they take an argument.
TRANSFORM_ARITY = {
    "trim": True,
    "unique": False,
    "exposure": False,
    "first": False,
    "frequency": False,
    "remove_if_not_all": True,
    "remove_if_last_and_not_all": True,
}
# The second spelling of the identity transform.
TRANSFORM_ALIASES = {"unique_path": "unique"}


@dataclass(frozen=True)
class AttributionConfig:
    """Settings shared by every table of one attribution run.

    window_start, window_end: the conversion window, both dates included.
    touch_hosts: page hosts whose views count as touches (exact match).
    lookback_days: how far before a conversion a touch may lie.
    lookback_steps: keep only the last n channels in ``path``; 0 keeps all.
    path_transforms: ordered (name, argument) steps that make
        ``transformedPath``; applied first to last.
    intrasession_channels: keep every view that carries a medium instead of
        the first view of each session.
    day_mode: ``calendar`` compares UTC dates, ``elapsed`` counts whole
        24-hour periods.
    exclude_future_touches: drop touches later than the conversion itself.
    default_spend: placeholder spend per channel when no costs are given.
    """

    window_start: date
    window_end: date
    touch_hosts: tuple[str, ...]
    lookback_days: int = 30
    lookback_steps: int = 0
    path_transforms: tuple[tuple[str, object], ...] = (("exposure", None),)
    intrasession_channels: bool = False
    day_mode: str = "calendar"
    exclude_future_touches: bool = False
    default_spend: float = 10000.0

    def __post_init__(self) -> None:
        if self.window_end < self.window_start:
            raise ValueError("window_end lies before window_start")
        if not self.touch_hosts:
            raise ValueError("touch_hosts must name at least one host")
        if isinstance(self.touch_hosts, str):
            raise ValueError("touch_hosts must be a sequence of host names")
        object.__setattr__(self, "touch_hosts", tuple(self.touch_hosts))
        if self.lookback_days < 0:
            raise ValueError("lookback_days must be >= 0")
        if self.day_mode not in DAY_MODES:
            raise ValueError(f"day_mode must be one of {DAY_MODES}")
        chain = []
        for step in self.path_transforms:
            name, arg = (step, None) if isinstance(step, str) else tuple(step)
            name = TRANSFORM_ALIASES.get(name.lower(), name.lower())
            if name not in TRANSFORM_ARITY:
                raise ValueError(f"unknown path transform {name!r}")
            if name == "trim" and arg is None:
                raise ValueError("trim needs a step count")
            chain.append((name, arg))
        object.__setattr__(self, "path_transforms", tuple(chain))

    def with_(self, **changes) -> "AttributionConfig":
        """A copy with some settings changed."""
        return replace(self, **changes)
