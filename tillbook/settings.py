"""Business rules that control how a run filters and groups sales."""

from __future__ import annotations

import zoneinfo
from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import cache
from typing import Any


@cache
def get_timezone_names() -> frozenset[str]:
    """Return the available IANA time zone names."""
    return frozenset(zoneinfo.available_timezones())


@dataclass(frozen=True)
class CategoryRule:
    """Rule that maps category text containing ``pattern`` to ``label``.

    A pattern lists alternatives separated by ``|``. ``.*`` matches any sequence of characters and
    everything else is literal. It is matched against lowercased text.
    """

    pattern: str
    label: str


@dataclass(frozen=True)
class Daypart:
    """Local hour range from ``start`` (inclusive) to ``end`` (exclusive). May span midnight."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if not (0 <= self.start < 24 and 0 <= self.end < 24) or self.start == self.end:
            raise ValueError(
                f"a daypart needs two different hours from 0 to 23, got {self}"
            )

    @property
    def hours(self) -> frozenset[int]:
        num_hours = (self.end - self.start) % 24
        return frozenset((self.start + offset) % 24 for offset in range(num_hours))

    @property
    def label(self) -> str:
        """The hour range in 12-hour format, such as ``09AM-07PM``."""
        return "-".join(
            f"{hour % 12 or 12:02d}{'AM' if hour < 12 else 'PM'}"
            for hour in (self.start, self.end)
        )


# Keyword patterns for the reported categories. The first matching rule applies.
CATEGORY_RULES = (
    CategoryRule("jewel", "Jewellery"),
    CategoryRule("bag", "Bags"),
    CategoryRule("cosmetic|makeup", "Cosmetics"),
    CategoryRule("skin", "Skincare"),
    CategoryRule("f&b|food|beverage", "Beverages"),
    CategoryRule("live.*menu", "Live Menu"),
    CategoryRule("snack", "Snack Spot"),
    CategoryRule("frag", "Fragrances"),
    CategoryRule("style", "Style Studio"),
    CategoryRule("croch", "Crochet"),
    CategoryRule("tedd", "Teddy"),
)


@dataclass(frozen=True)
class Settings:
    """Configuration for cleaning and reporting.

    Attributes:
        cashier: Cashier login to report on, or ``None`` for all logins.
        time_zone: IANA time zone of the store.
        date_formats: Spark datetime patterns for non-ISO-8601 dates, which are parsed as UTC.
        category_rules: Ordered rules that map free text to category labels.
        allowed_categories: Category labels to report. Defaults to the labels of all rules.
        band_width: Width of a price band.
        focus_categories: Categories included in the top-customer and wide-band reports.
        focus_band_width: Width of a price band in the focus category report.
        top_customers: Maximum number of customers in a top-customer list.
        day: Daytime hours.
        night: Nighttime hours. Hours in neither daypart are excluded from comparisons.
    """

    cashier: str | None
    time_zone: str = "Asia/Kolkata"
    date_formats: tuple[str, ...] = ()
    category_rules: tuple[CategoryRule, ...] = CATEGORY_RULES
    allowed_categories: tuple[str, ...] | None = None
    band_width: int = 50
    focus_categories: tuple[str, ...] = ("Skincare", "Cosmetics")
    focus_band_width: int = 100
    top_customers: int = 5
    day: Daypart = Daypart(9, 19)
    night: Daypart = Daypart(19, 6)

    def __post_init__(self) -> None:
        for name in ("band_width", "focus_band_width", "top_customers"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(f"{name} must be a whole number of at least 1")
        for name in ("date_formats", "allowed_categories", "focus_categories"):
            values = getattr(self, name) or ()
            if isinstance(values, str) or len(set(values)) < len(values):
                raise ValueError(f"{name} must be a list of different texts")
        if not self.category_rules:
            raise ValueError("at least one category rule is needed")
        if self.day.hours & self.night.hours:
            raise ValueError("day and night must not overlap")
        if self.time_zone not in get_timezone_names():
            raise ValueError(f"{self.time_zone!r} is not an IANA time zone")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a mapping, such as a parsed TOML file."""
        unknown_keys = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        if "cashier" not in values:
            raise ValueError("a cashier must be given")

        def parse_value(name: str, value: Any) -> Any:
            if name == "category_rules":
                return tuple(CategoryRule(**rule) for rule in value)
            if name in ("day", "night"):
                return Daypart(**value)
            return tuple(value) if isinstance(value, list) else value

        return cls(**{name: parse_value(name, value) for name, value in values.items()})

    @property
    def categories(self) -> tuple[str, ...]:
        """The category labels retained during cleaning."""
        if self.allowed_categories is not None:
            return self.allowed_categories
        return tuple(dict.fromkeys(rule.label for rule in self.category_rules))
