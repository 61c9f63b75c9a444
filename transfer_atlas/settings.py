"""Business rules and model settings for a run, with their defaults."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, replace

# Maps the published long-format columns, in source order, to their internal names.
PUBLISHED_FIELDS = {
    "co_mun": "territory_id",
    "no_mun": "territory_name",
    "ano": "year",
    "social_categoria": "category",
    "social_subcategoria": "indicator",
    "valor": "value",
}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Programme:
    """The publisher's labels for the programme and its three indicators, matched exactly."""

    category: str = "Amparo Básico"
    total_label: str = "Valor repassado"
    families_label: str = "Famílias atendidas"
    benefit_label: str = "Benefício médio"
    # CSV column order to assume when no header is available.
    csv_header: tuple[str, ...] = tuple(PUBLISHED_FIELDS)

    def __post_init__(self) -> None:
        missing_fields = [
            name for name in PUBLISHED_FIELDS if name not in self.csv_header
        ]
        _require(not missing_fields, f"csv_header lacks the fields {missing_fields}")

    @property
    def labels(self) -> dict[str, str]:
        """Mapping from each measure column in the annual table to its indicator label."""
        return {
            "total_value": self.total_label,
            "beneficiaries": self.families_label,
            "avg_value": self.benefit_label,
        }


@dataclass(frozen=True)
class MonthlyRules:
    """Rules for allocating annual values to months, and withdrawal rate risk thresholds."""

    first_year: int = 2021
    # Weight of each calendar month, January to December.
    seasonality: tuple[float, ...] = (0.96, 0.96, 1, 1, 1, 1, 1, 1, 1, 1, 1.05, 1.05)
    # The withdrawal factor starts at this base and increases by one percentage point per month
    # of the year and per unit of the territory code modulo territory_cycle.
    base_withdrawal_factor: float = 0.91
    territory_cycle: int = 7
    high_risk_below_pct: float = 92.0
    moderate_risk_below_pct: float = 96.0

    def __post_init__(self) -> None:
        _require(
            len(self.seasonality) == 12,
            "seasonality needs a weight for each of 12 months",
        )
        _require(self.territory_cycle >= 1, "territory_cycle must be at least 1")


@dataclass(frozen=True)
class ForecastSettings:
    """Random forest regression hyperparameters for the transfer forecast."""

    trees: int = 250
    max_depth: int = 10
    min_leaf_rows: int = 2
    # Number of bins shared by the features. More bins give finer splits but slower training.
    bins: int = 128
    seed: int = 42

    def __post_init__(self) -> None:
        sizes = (self.trees, self.max_depth, self.min_leaf_rows, self.bins)
        _require(
            min(sizes) >= 1,
            "trees, max_depth, min_leaf_rows and bins must be at least 1",
        )


@dataclass(frozen=True)
class ClusterSettings:
    """Candidate cluster counts and the number of k-means initialisations for each."""

    cluster_counts: tuple[int, ...] = (3, 4, 5, 6)
    starts: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            min(self.cluster_counts, default=0) >= 2, "cluster_counts must be 2 or more"
        )
        _require(self.starts >= 1, "starts must be at least 1")


@dataclass(frozen=True)
class AnomalySettings:
    """Isolation forest hyperparameters, including the fraction of rows to flag as anomalies."""

    trees: int = 100
    rows_per_tree: int = 256
    contamination: float = 0.03
    seed: int = 42

    def __post_init__(self) -> None:
        sizes = (self.trees, self.rows_per_tree)
        _require(min(sizes) >= 1, "trees and rows_per_tree must be at least 1")
        _require(
            0 <= self.contamination <= 0.5,
            "contamination must be a share from 0 to 0.5",
        )


@dataclass(frozen=True)
class Settings:
    """All settings for a run."""

    programme: Programme = Programme()
    monthly: MonthlyRules = MonthlyRules()
    forecast: ForecastSettings = ForecastSettings()
    clusters: ClusterSettings = ClusterSettings()
    anomalies: AnomalySettings = AnomalySettings()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse a TOML document with one table per section and apply it over the defaults."""
        defaults = {section.name: section.default for section in fields(cls)}
        sections = {}
        for name, values in tomllib.loads(text).items():
            is_section = name in defaults and isinstance(values, dict)
            _require(is_section, f"{name} is not one of the sections {list(defaults)}")
            unknown_keys = set(values) - {
                setting.name for setting in fields(defaults[name])
            }
            _require(
                not unknown_keys,
                f"unknown settings in [{name}]: {sorted(unknown_keys)}",
            )
            overrides = {
                key: tuple(v) if isinstance(v, list) else v for key, v in values.items()
            }
            sections[name] = replace(defaults[name], **overrides)
        return cls(**sections)
