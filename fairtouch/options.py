"""Path builder options, validated before any data is read or written."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from fairtouch.functions.channels import PLATFORMS
from fairtouch.functions.times import ADVERTISER_ZONE

# Matches a yyyy-MM-dd date within an option value.
DATE_PATTERN = r"[12]\d{3}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
# Wildcard that matches all products, as well as events without a product.
ANY_PRODUCT = "*"


def find_date(text: str | date) -> date:
    """Extract the first yyyy-MM-dd date from ``text``."""
    match = re.search(DATE_PATTERN, str(text), re.ASCII)
    if not match:
        raise ValueError(f"no yyyy-MM-dd date in {text!r}")
    try:
        return date.fromisoformat(match.group())
    except ValueError as error:
        raise ValueError(f"{match.group()} is not a date") from error


def midnight_ms(day: str | date, zone: str = ADVERTISER_ZONE) -> int:
    """Return the start of ``day`` in epoch milliseconds. ``zone`` is a UTC offset or zone name."""
    tzinfo = datetime.strptime(zone, "%z").tzinfo if zone[0] in "+-" else ZoneInfo(zone)
    return int(datetime.combine(find_date(day), time(), tzinfo).timestamp()) * 1000


@dataclass(frozen=True)
class ReportWindow:
    """A report's time range: conversions in ``[start, finish)``, touches from ``hold`` onward."""

    hold_ms: int
    start_ms: int
    finish_ms: int

    def __post_init__(self) -> None:
        if not self.hold_ms <= self.start_ms < self.finish_ms:
            raise ValueError("report dates must be in the order hold <= start < finish")

    @classmethod
    def parse(
        cls,
        hold: str | date,
        start: str | date,
        finish: str | date,
        zone: str = ADVERTISER_ZONE,
    ) -> "ReportWindow":
        """Build a window bounded at midnight on the given dates, which may be embedded in text."""
        return cls(*(midnight_ms(text, zone) for text in (hold, start, finish)))


@dataclass(frozen=True)
class PathOptions:
    """Event filters, journey selection and channel granularity for the path builder.

    With ``strict``, an event from a platform without a channel rule fails the job before it writes.
    """

    window: ReportWindow
    goals: tuple[str, ...]
    products: tuple[str, ...]
    platforms: tuple[str, ...]
    converting: bool
    depth: str
    strict: bool = False

    def __post_init__(self) -> None:
        missing = [
            name for name, value in vars(self).items() if value in (None, "", ())
        ]
        if missing:
            raise ValueError(f"missing options: {', '.join(missing)}")
        unknown = sorted(set(self.platforms) - set(PLATFORMS))
        if unknown:
            raise ValueError(
                f"unknown platforms {unknown}; choose from {', '.join(PLATFORMS)}"
            )

    @classmethod
    def parse(
        cls,
        *,
        hold: str,
        start: str,
        finish: str,
        goals: str | Iterable[str],
        products: str | Iterable[str],
        platforms: str | Iterable[str],
        mode: str | bool,
        depth: str,
        zone: str = ADVERTISER_ZONE,
        strict: bool = False,
    ) -> "PathOptions":
        """Parse options from raw user input.

        Lists may be comma-separated strings. ``mode`` is true for converted journeys and false
        for open ones.
        """
        converting = {"true": True, "false": False}.get(str(mode).lower())
        if converting is None:
            raise ValueError(f"mode must be true or false, not {mode!r}")
        window = ReportWindow.parse(hold, start, finish, zone)
        return cls(
            window,
            *map(listed, (goals, products, platforms)),
            converting,
            depth,
            strict,
        )


def listed(values: str | Iterable[str] | None) -> tuple[str, ...]:
    """Return the trimmed, non-empty items of an iterable or comma-separated string."""
    items = values.split(",") if isinstance(values, str) else values or ()
    return tuple(filter(None, (str(item).strip() for item in items)))
