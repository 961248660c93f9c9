"""Configuration objects: the age band of the matching rule and the per-league presets."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AgeBand:
    """Which ages a current entity of age ``a`` is matched to.

    Young (``a < young_below``) and old (``a > old_above``) entities match peers whose age is
    within ``width`` years; everybody else matches the exact age only.  The band depends on the
    current age alone, so matching is not symmetric.
    """

    young_below: int = 24
    old_above: int = 32
    width: int = 1


@dataclass(frozen=True)
class LeaguePreset:
    """Parameters of one forecasting setup."""

    name: str
    first_period: int
    last_period: int
    current_period: int
    min_exposure: int
    stats: tuple[str, ...]
    k: int
    max_rounds: int
    usage_ratio: float | None = None
    band: AgeBand = AgeBand()


# Baseball: season totals of runs batted in and hits, 1980-2014, more than 121 games.
MLB = LeaguePreset(
    name="mlb",
    first_period=1980,
    last_period=2014,
    current_period=2014,
    min_exposure=121,
    stats=("rbi", "h"),
    k=15,
    max_rounds=5000,
)

# Basketball: per-game points, assists and rebounds, 1980-2015, more than 61 games and
# more than 15 minutes per game.
NBA = LeaguePreset(
    name="nba",
    first_period=1980,
    last_period=2015,
    current_period=2015,
    min_exposure=61,
    stats=("pts", "ast", "reb"),
    k=40,
    max_rounds=10000,
    usage_ratio=15.0,
)

# Customers by order year as a stand-in panel: per-line quantity, discount and tax,
# 1995-1999, more than 3 order lines and more than 15 units per line.
CUSTOMERS = LeaguePreset(
    name="customers",
    first_period=1995,
    last_period=1999,
    current_period=1999,
    min_exposure=3,
    stats=("qty", "disc", "tax"),
    k=0,
    max_rounds=0,
    usage_ratio=15.0,
)


@dataclass(frozen=True)
class CurveSettings:
    """Gradient-descent settings of a per-group polynomial age curve."""

    degree: int = 2
    step: float = 0.005
    max_iter: int = 3000
    tol: float = 0.001


# The quadratic curve of the forecast jobs and the cubic curve fitted from explicit peer lists.
QUADRATIC_CURVE = CurveSettings(degree=2, step=0.005, max_iter=3000)
CUBIC_CURVE = CurveSettings(degree=3, step=0.001, max_iter=500)

# Forecast scoring: the default miss margin and the accuracy sweep, margins i * 0.05, i = 0..40.
MISS_MARGIN = 0.1
SWEEP_STEPS = 41
SWEEP_STEP = 0.05
