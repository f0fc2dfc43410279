"""Settings that vary between yearly downloads: file layouts, unit factors and reliability scores.

Callers only specify overrides of the defaults, in a TOML file such as::

    [tri]
    follow_labels = true
    kg_per_unit = { Pounds = 0.45359237 }

    [tri.layouts.3c]
    width = 113
    positions = { potw_estimated = 111 }

    [npri]
    basis_scores = { NI = 5 }
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from decimal import Decimal
from pathlib import Path
from typing import Any, TypeVar

from wastetrail.sources.tri_layouts import LAYOUTS, Layout

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class TriSettings:
    """Settings for the US files. Unit names are lower case and matched case-insensitively.

    With ``follow_labels``, columns are located by their label in each file's header, and a line may
    have as many fields as that header.
    """

    layouts: Mapping[str, Layout]
    kg_per_unit: Mapping[str, Decimal]
    basis_scores: Mapping[str, int]
    follow_labels: bool = False


@dataclass(frozen=True)
class NpriSettings:
    """Settings for the Canadian files.

    ``positions`` are zero-based, and a record has up to ``width`` fields.
    """

    width: int
    positions: Mapping[str, int]
    kg_per_unit: Mapping[str, Decimal]
    basis_scores: Mapping[str, int]


@dataclass(frozen=True)
class NpiSettings:
    """Settings for the Australian records, whose basis field lists single-digit method codes."""

    method_scores: Mapping[str, int]


@dataclass(frozen=True)
class Configuration:
    """Settings for all three registers."""

    tri: TriSettings
    npri: NpriSettings
    npi: NpiSettings

    def updated(self, overrides: Mapping[str, Mapping[str, Any]]) -> Configuration:
        """Return a copy with ``overrides`` applied. Mappings are merged; unknown settings raise."""
        tri_overrides = dict(overrides.get("tri", {}))
        tri_overrides["kg_per_unit"] = {
            unit.lower(): kg
            for unit, kg in tri_overrides.get("kg_per_unit", {}).items()
        }
        tri_overrides["layouts"] = {
            name: self.tri.layouts.get(name, Layout(name, 0, {})).updated(
                **layout_overrides
            )
            for name, layout_overrides in tri_overrides.get("layouts", {}).items()
        }
        merged = _merge_settings(self, {**overrides, "tri": tri_overrides})
        if unknown := merged.npri.positions.keys() - self.npri.positions.keys():
            raise ValueError(
                f"the Canadian files have no column {', '.join(sorted(unknown))}"
            )
        return merged


def _merge_settings(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    if unknown := overrides.keys() - {field.name for field in fields(settings)}:
        raise ValueError(f"there is no setting {', '.join(sorted(unknown))}")

    def merge_value(old: Any, new: Any) -> Any:
        if not isinstance(new, Mapping):
            return new
        return {**old, **new} if isinstance(old, Mapping) else _merge_settings(old, new)

    return replace(
        settings,
        **{k: merge_value(getattr(settings, k), v) for k, v in overrides.items()},
    )


# Reliability scores range from 1 (best) to 5 (worst).
DEFAULTS = Configuration(
    TriSettings(
        layouts={layout.name: layout for layout in LAYOUTS},
        kg_per_unit={"pounds": Decimal("0.453592"), "grams": Decimal("0.001")},
        # O: other approaches, C: mass balance, E*: emission factors, M*: monitoring.
        basis_scores={
            "O": 4,
            "C": 3,
            "E": 2,
            "E1": 2,
            "E2": 2,
            "M": 1,
            "M1": 1,
            "M2": 1,
        },
    ),
    NpriSettings(
        width=16,
        positions={
            "reporting_year": 0,
            "national_facility_id": 1,
            "national_sector_code": 4,
            "national_substance_id": 6,
            "national_substance_name": 7,
            "group_name": 9,
            "national_transfer_class_name": 11,
            "quantity": 13,
            "units": 14,
            "basis": 15,
        },
        kg_per_unit={
            "tonnes": Decimal("1000"),
            "kg": Decimal("1"),
            "grams": Decimal("0.001"),
        },
        # O: engineering estimates, C: mass balance, M*: measurements, E*: emission factors,
        # empty: not reported.
        basis_scores={"O": 4, "C": 3, "M": 1, "M1": 1, "M2": 1, "M3": 1}
        | {"E": 2, "E1": 2, "E2": 2, "": 5},
    ),
    # 1: mass balance, 2: engineering calculation, 3: direct measurement, 4: transfer factors,
    # 5: approved alternative.
    NpiSettings(method_scores={"1": 3, "2": 4, "3": 1, "4": 2, "5": 4}),
)


def read_configuration(path: str | Path) -> Configuration:
    """Read overrides from a TOML file on the submitting machine and apply them to the defaults."""
    text = Path(path).read_text(encoding="utf-8")
    return DEFAULTS.updated(tomllib.loads(text, parse_float=Decimal))
