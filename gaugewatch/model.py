"""The detector's parameters: a few dozen numbers from which the scoring expressions are generated."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

Point = tuple[float, ...]


class ModelError(ValueError):
    """A model is missing, incomplete or cannot be fitted."""


class ConvergenceError(ModelError):
    """A fit did not converge within the iteration limit."""


def _validate_point(
    values: Sequence[float] | None, n_features: int, description: str
) -> Point:
    if values is None or len(values) != n_features:
        raise ModelError(
            f"{description} must have one value for each of the {n_features} features"
        )
    if not all(value is not None and math.isfinite(value) for value in values):
        raise ModelError(f"{description} must be finite")
    return tuple(float(value) for value in values)


@dataclass(frozen=True)
class Scaler:
    """Standardisation parameters: each feature scales to ``(x - mean) / std``, or 0 where ``std`` is 0."""

    features: tuple[str, ...]
    mean: Point
    std: Point

    def __post_init__(self) -> None:
        n_features = len(self.features)
        object.__setattr__(self, "features", tuple(self.features))
        object.__setattr__(self, "mean", _validate_point(self.mean, n_features, "mean"))
        object.__setattr__(self, "std", _validate_point(self.std, n_features, "std"))

    def physical(self, point: Point) -> Point:
        """Convert a standardised point back to the original feature units."""
        return tuple(
            mean + std * value for mean, std, value in zip(self.mean, self.std, point)
        )


@dataclass(frozen=True)
class Detector:
    """A scaler and the standardised cluster centres of normal behaviour. A centre's index is its cluster ID."""

    scaler: Scaler
    centres: tuple[Point, ...]

    def __post_init__(self) -> None:
        if not self.centres:
            raise ModelError("a detector needs at least one centre")
        n_features = len(self.features)
        object.__setattr__(
            self,
            "centres",
            tuple(_validate_point(c, n_features, "a centre") for c in self.centres),
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features


def get_required_features(models: Iterable[Detector]) -> tuple[str, ...]:
    """Return the distinct features required by any of the models."""
    return tuple(dict.fromkeys(name for model in models for name in model.features))
