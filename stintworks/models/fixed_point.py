"""Iterating a table of estimates to a fixed point, with Anderson acceleration.

Rating every driver against every other converges slowly if each pass merely takes the step that it computes:
hundreds of passes are common. Mixing the last few steps so that they cancel as far as possible (Walker and Ni,
"Anderson Acceleration for Fixed-Point Iterations", 2011) needs about a dozen. The estimates and their history stay
in a table; all that leaves the cluster in a pass are a few inner products.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from stintworks.functions.expressions import named_columns
from stintworks.sources.scratch import materialize

log = logging.getLogger(__name__)

HISTORY_SIZE = 12
MAX_PASSES = 300

# Steps this small are at the limit of double precision, whatever the error bound says.
_NEGLIGIBLE_STEP = 1e-9

# A step this many times as long as the one before shows that the mix overshot; the history is then forgotten.
_OVERSHOOT_FACTOR = 4


def solve(
    start: DataFrame,
    improve: Callable[[DataFrame], DataFrame],
    tolerance: float,
    folder: str,
) -> DataFrame:
    """Improve the column ``estimate`` of a table until it is within ``tolerance`` of the fixed point.

    ``improve`` returns the rows and columns that it is given plus ``step``, the change that it proposes, and
    ``error``, whose greatest value bounds the distance of any estimate from the solution. Every pass is written
    under ``folder``, which keeps the plan short and lets a lost executor's work be redone from the last pass.
    """
    columns = start.columns
    fixed = [name for name in columns if name != "estimate"]
    state = start.select(
        "*",
        *named_columns(
            steps="CAST(array() AS array<double>)",
            targets="CAST(array() AS array<double>)",
        ),
    )
    figures = named_columns(
        error="max(error)",
        step="max(abs(steps[0]))",
        **{
            f"product_{age}": f"sum(steps[0] * get(steps, {age}))"
            for age in range(HISTORY_SIZE)
        },
    )
    products = np.empty((0, 0))
    for number in range(MAX_PASSES):
        kept = min(len(products), HISTORY_SIZE - 1)
        proposed = improve(state).selectExpr(
            *columns,
            "error",
            f"array_prepend(slice(steps, 1, {kept}), step) AS steps",
            f"array_prepend(slice(targets, 1, {kept}), estimate + step) AS targets",
        )
        state = materialize(proposed, f"{folder}/pass-{number}")
        (seen,) = state.agg(*figures).collect()
        if (
            seen.error is None
            or seen.error <= tolerance
            or seen.step <= _NEGLIGIBLE_STEP
        ):
            log.info("Converged in %d passes", number + 1)
            return state.select(columns)
        if not np.isfinite(seen.step):
            break
        products = _update_gram_matrix(
            products[:kept, :kept], [seen[f"product_{age}"] for age in range(kept + 1)]
        )
        weights = ", ".join(f"{weight:.17e}" for weight in _mixing_weights(products))
        mixed = f"aggregate(zip_with(targets, array({weights}), (t, w) -> t * coalesce(w, 0)), 0e0, (a, b) -> a + b)"
        state = state.selectExpr(*fixed, "steps", "targets", f"{mixed} AS estimate")
    raise ArithmeticError(
        f"The estimates did not converge; the passes so far are in {folder}"
    )


def _update_gram_matrix(products: np.ndarray, latest: list[float]) -> np.ndarray:
    """The inner products of the remembered steps, latest first."""
    if len(products) and latest[0] > _OVERSHOOT_FACTOR**2 * products[0, 0]:
        return np.array([latest[:1]])
    grown = np.pad(products, (1, 0))
    grown[0, :] = grown[:, 0] = latest
    return grown


def _mixing_weights(products: np.ndarray) -> np.ndarray:
    """The weights, summing to 1, that make the mix of the remembered steps shortest."""
    lengths = np.sqrt(np.diag(products))
    cosines = products / np.outer(lengths, lengths) + 1e-10 * np.eye(len(products))
    weights = np.linalg.solve(cosines, 1 / lengths) / lengths
    return weights / weights.sum()
