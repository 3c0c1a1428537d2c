"""Release and handover policies. Values are validated on construction, whether set in code or loaded from a file."""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields
from typing import Any, ClassVar, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from leadloom.cost.regression import THRESHOLDS
from leadloom.sources import files

READINESS_COMPONENTS = ("health", "dashboard", "runbook", "incident_operations")
DEFAULT_WEIGHT = 1 / len(READINESS_COMPONENTS)


class PolicyError(ValueError):
    """Raised when a policy is invalid or unreadable. The message names the file or the field."""


def _is_number(value: Any) -> bool:
    return (
        isinstance(value, int | float)
        and not isinstance(value, bool)
        and -math.inf < value < math.inf
    )


# Validation rules, keyed by field name prefix.
FIELD_RULES = {
    "min": (
        "a number from 0 to 1",
        lambda value: _is_number(value) and 0 <= value <= 1,
    ),
    "max": (
        "a number that is not negative",
        lambda value: _is_number(value) and value >= 0,
    ),
    "require": ("true or false", lambda value: isinstance(value, bool)),
    "readiness": (
        "an object of numbers",
        lambda value: isinstance(value, Mapping)
        and all(map(_is_number, value.values())),
    ),
}


@dataclass(frozen=True)
class Policy:
    """Base class for policies. Field names match the keys in the JSON file, which must also set `contract_version`."""

    CONTRACT_VERSION: ClassVar[str]

    def __post_init__(self):
        for name, value in vars(self).items():
            expected, is_valid = FIELD_RULES[name.partition("_")[0]]
            if not is_valid(value):
                raise PolicyError(f"{name} must be {expected}, not {value!r}")

    @classmethod
    def load(cls, spark: SparkSession, path: str | None) -> Self:
        """Load a policy from a JSON file. Defaults apply if no path is given, and to omitted or null fields."""
        if not path:
            return cls()
        try:
            config = json.loads(files.read_text(spark, path))
        except (Py4JJavaError, ValueError) as error:
            raise PolicyError(f"The policy {path} is unreadable") from error
        if not isinstance(config, dict):
            raise PolicyError(f"The policy {path} is not a JSON object")
        if config.get("contract_version") != cls.CONTRACT_VERSION:
            raise PolicyError(
                f"contract_version of {path} must be {cls.CONTRACT_VERSION!r}"
            )
        return cls(
            **{
                f.name: config[f.name]
                for f in fields(cls)
                if config.get(f.name) is not None
            }
        )

    def document(self) -> dict[str, Any]:
        """Serialize the effective policy to a dict in the format that `load` reads."""
        return {"contract_version": self.CONTRACT_VERSION, **asdict(self)}


@dataclass(frozen=True)
class ReleasePolicy(Policy):
    """Thresholds for release validation and cost regressions.

    Each of the `READINESS_COMPONENTS` has a default weight of 0.25, and negative weights are clamped to 0. If all
    weights are 0, the components are weighted equally.
    """

    CONTRACT_VERSION = "phase11.policy.v1"

    min_artifact_coverage: float = 0.8
    min_operational_readiness_score: float = 0.7
    readiness_weights: Mapping[str, float] = field(default_factory=dict)
    max_credits_regression_pct: float = THRESHOLDS["credits_used"]
    max_elapsed_regression_pct: float = THRESHOLDS["elapsed_seconds"]
    max_forecast_mismatch_pct: float = 25.0

    def __post_init__(self):
        super().__post_init__()
        weights = {
            name: max(0.0, float(self.readiness_weights.get(name, DEFAULT_WEIGHT)))
            for name in READINESS_COMPONENTS
        }
        effective_weights = (
            weights
            if any(weights.values())
            else dict.fromkeys(READINESS_COMPONENTS, DEFAULT_WEIGHT)
        )
        object.__setattr__(self, "readiness_weights", effective_weights)

    def cost_thresholds(self) -> dict[str, float]:
        return {
            "credits_used": self.max_credits_regression_pct,
            "elapsed_seconds": self.max_elapsed_regression_pct,
        }


@dataclass(frozen=True)
class HandoverPolicy(Policy):
    """Requirements that a validated review must meet for service handover."""

    CONTRACT_VERSION = "phase12.policy.v1"

    min_defense_readiness_score: float = 0.75
    min_handover_coverage: float = 0.85
    max_open_p1_failures: int = 0
    require_rehearsal_not_due: bool = True
