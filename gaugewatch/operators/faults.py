"""Inject labelled faults into readings so that a detector can be tested at any data volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugewatch.functions.draws import uniform
from gaugewatch.functions.sql import array, double, ident, text, with_columns
from gaugewatch.schema import FAULT_RATE, DEFAULT_SEED

Scenarios = Mapping[str, Mapping[str, tuple[float, float]]]

NO_FAULT = "none"

# Maps each fault scenario to the sensors it overwrites and the ranges their values are sampled from.
SCENARIOS: Scenarios = {
    "overheat": {"temp": (85.0, 110.0)},
    "freeze": {"temp": (-20.0, -5.0)},
    "gas_leak": {"co": (0.05, 0.2), "lpg": (0.05, 0.2)},
    "fire": {"temp": (150.0, 300.0), "smoke": (0.1, 0.5)},
    "humidity": {"humidity": (98.0, 100.0)},
}


def assign_fault_scenarios(
    df: DataFrame,
    key: Sequence[str],
    rate: float = FAULT_RATE,
    seed: int = DEFAULT_SEED,
    scenarios: Scenarios = SCENARIOS,
) -> DataFrame:
    """Add ``scenario``: a uniformly chosen fault with probability ``rate``, otherwise ``none``.

    Assignment is deterministic for a given seed and row ``key``. Raising the rate preserves the faults
    assigned at lower rates.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the fault rate must lie between 0 and 1, not {rate}")
    scenario_expr = f"get({array(map(text, scenarios))}, int({uniform(key, seed, 'scenario')} * {len(scenarios)}))"
    return with_columns(
        df,
        {
            "scenario": f"if({uniform(key, seed, 'fault')} < {double(rate)}, {scenario_expr}, '{NO_FAULT}')"
        },
    )


def inject_faults(
    df: DataFrame,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    scenarios: Scenarios = SCENARIOS,
) -> DataFrame:
    """Overwrite the sensors affected by each row's ``scenario`` with uniformly sampled values.

    Other values are unchanged. An affected sensor column is added if the input lacks it.
    """
    input_cols = df.columns
    when_clauses: dict[str, list[str]] = {}
    for scenario, ranges in scenarios.items():
        for sensor, (low, high) in ranges.items():
            value_expr = f"{double(low)} + {double(high - low)} * {uniform(key, seed, f'value of {sensor}')}"
            when_clauses.setdefault(sensor, []).append(
                f"WHEN {text(scenario)} THEN {value_expr}"
            )
    return with_columns(
        df,
        {
            sensor: f"CASE scenario {' '.join(clauses)} ELSE {ident(sensor) if sensor in input_cols else 'NULL'} END"
            for sensor, clauses in when_clauses.items()
        },
    )


def plant_faults(
    df: DataFrame,
    key: Sequence[str],
    rate: float = FAULT_RATE,
    seed: int = DEFAULT_SEED,
    scenarios: Scenarios = SCENARIOS,
) -> DataFrame:
    """Assign fault scenarios to a sample of rows and overwrite the affected sensors."""
    return inject_faults(
        assign_fault_scenarios(df, key, rate, seed, scenarios), key, seed, scenarios
    )
