"""Newton's method for the smoothed hinge loss (Chapelle, 2007).

``signed`` is a matrix of rows y * (x, 1). Multiplying it by the weights, whose last entry is the intercept,
gives the margins. Every data-dependent term is a sum over rows, so tasks can compute partial sums.
For sampled rows, ``copies`` holds the sample weights: the number of rows each one represents.
"""

from collections.abc import Callable

import numpy as np

# The hinge is smoothed over a band. A band of width h leaves the objective at most a fraction 2h too high.
BAND_WIDTHS = (1.0, 0.2, 0.04, 0.01)
# A solution has converged once its objective can improve by no more than this fraction.
TOLERANCE = 1e-3

_STEP_SIZES = np.append(0, 2 ** -np.arange(0, 20, 0.5))
_MAX_STEPS_PER_BAND = 1000
_INTERCEPT_DAMPING = 1e-2
_ROWS_PER_COPY = 2048
_MARGINS_AT_ONCE = 16_384


def minimize(
    weights: np.ndarray,
    c: float,
    widths: tuple[float, ...],
    compute_steps: Callable[[np.ndarray, float], np.ndarray],
    evaluate_steps: Callable[[np.ndarray, np.ndarray, float], np.ndarray],
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Optimize each row of ``weights`` with Newton steps and line search until convergence, for each band in turn.

    Per row, ``compute_steps`` returns the result of ``compute_newton_step`` and ``evaluate_steps`` that of
    ``losses_along``.
    """
    for width in widths:
        converged = np.zeros(len(weights), bool)
        for _ in range(_MAX_STEPS_PER_BAND):
            step_results = compute_steps(weights, width)
            steps = step_results[:, :-1]
            predicted_decrease = step_results[:, -1]
            candidates = weights[:, None] + _STEP_SIZES[:, None] * steps[:, None]
            objectives = compute_l2_penalty(candidates) + c * evaluate_steps(
                weights, steps, width
            )
            best_indices = objectives.argmin(axis=1)
            weights = candidates[np.arange(len(weights)), best_indices]
            converged |= (
                predicted_decrease <= tolerance * np.abs(objectives[:, 0])
            ) | (best_indices == 0)
            if converged.all():
                break
        else:
            raise ArithmeticError(
                f"the SVM did not converge in {_MAX_STEPS_PER_BAND} steps; try a smaller c"
            )
    return weights


def minimize_locally(
    weights: np.ndarray, c: float, widths: tuple[float, ...], *step_fns: Callable
) -> np.ndarray:
    """Run ``minimize`` inside a task, with a tighter final tolerance because the result decides when a fit stops."""
    return minimize(
        minimize(weights, c, widths[:-1], *step_fns),
        c,
        widths[-1:],
        *step_fns,
        TOLERANCE / 100,
    )


def compute_l2_penalty(weights: np.ndarray) -> np.ndarray:
    return np.square(weights[..., :-1]).sum(axis=-1) / 2


def compute_gradient_and_hessian(
    signed: np.ndarray,
    weights: np.ndarray,
    width: float,
    copies: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the gradient of the smoothed loss, followed by its flattened Hessian."""
    slack = 1 - signed @ weights
    scales = np.broadcast_to(np.sqrt(copies), len(signed))
    band_indices = np.flatnonzero((slack > 0) & (slack <= width))
    chunk_bounds = range(_ROWS_PER_COPY, len(band_indices), _ROWS_PER_COPY)
    chunks = (
        signed[indices] * scales[indices, None]
        for indices in np.split(band_indices, chunk_bounds)
    )
    return np.append(
        -copies * np.clip(slack / width, 0, 1) @ signed,
        sum(chunk.T @ chunk for chunk in chunks) / width,
    )


def compute_gradient_and_loss(
    signed: np.ndarray,
    margins: np.ndarray,
    width: float,
    copies: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the gradient of the smoothed loss, followed by the loss itself."""
    return np.append(
        -copies * np.clip((1 - margins) / width, 0, 1) @ signed,
        _compute_smoothed_loss(margins, width, copies),
    )


def compute_sampling_importance(margins: np.ndarray) -> np.ndarray:
    """Score each row's importance to the curvature of the loss, which is linear for rows outside the band."""
    return 1 / (np.abs(1 - margins) + 2 * BAND_WIDTHS[-1])


def compute_subsampled_newton_step(
    signed: np.ndarray,
    copies: np.ndarray,
    full_gradient_and_loss: np.ndarray,
    weights: np.ndarray,
    c: float,
) -> np.ndarray:
    """Like ``compute_newton_step``, for a model with the sample's curvature and the full data's gradient and loss.

    The step is therefore zero exactly at the full objective's minimum, regardless of the sample (Shamir et al., 2014).
    """
    correction = full_gradient_and_loss - compute_gradient_and_loss(
        signed, signed @ weights, BAND_WIDTHS[-1], copies
    )
    # Damp the intercept, which is otherwise unconstrained if the sample is one-sided.
    damping = np.append(np.zeros(len(weights) - 1), _INTERCEPT_DAMPING / c)

    def compute_step(current_weights: np.ndarray, width: float) -> np.ndarray:
        derivatives = compute_gradient_and_hessian(
            signed, current_weights[0], width, copies
        )
        derivatives[: len(weights)] += correction[:-1] + damping * (
            current_weights[0] - weights
        )
        return compute_newton_step(current_weights[0], derivatives, c)[None]

    def evaluate_step(
        current_weights: np.ndarray, steps: np.ndarray, width: float
    ) -> np.ndarray:
        deltas = current_weights - weights + _STEP_SIZES[:, None] * steps
        loss_adjustments = (
            correction[-1] + deltas @ correction[:-1] + np.square(deltas) @ damping / 2
        )
        return (
            losses_along(signed, current_weights[0], steps[0], width, copies)
            + loss_adjustments
        )[None]

    solution = minimize_locally(
        weights[None], c, BAND_WIDTHS[1:], compute_step, evaluate_step
    )
    objective = (
        compute_l2_penalty(solution[0])
        + c * evaluate_step(solution, np.zeros_like(solution), BAND_WIDTHS[-1])[0, 0]
    )
    return np.append(
        solution[0] - weights,
        compute_l2_penalty(weights) + c * full_gradient_and_loss[-1] - objective,
    )


def compute_newton_step(
    weights: np.ndarray, derivatives: np.ndarray, c: float
) -> np.ndarray:
    """Return the step to the minimum of the quadratic model, followed by the predicted decrease in the objective."""
    size = len(weights)
    gradient = np.append(weights[:-1], 0) + c * derivatives[:size]
    ridge = np.diag(np.append(np.ones(size - 1), _INTERCEPT_DAMPING))
    step = -np.linalg.solve(
        ridge + c * derivatives[size:].reshape(size, size), gradient
    )
    return np.append(step, -gradient @ step / 2)


def losses_along(
    signed: np.ndarray,
    weights: np.ndarray,
    step: np.ndarray,
    width: float,
    copies: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the smoothed loss at each line search step size: zero first, then decreasing fractions of ``step``."""
    margins = signed @ weights
    margin_deltas = signed @ step
    chunk_size = max(1, _MARGINS_AT_ONCE // max(len(signed), 1))
    step_size_chunks = (
        _STEP_SIZES[start : start + chunk_size, None]
        for start in range(0, len(_STEP_SIZES), chunk_size)
    )
    return np.concatenate(
        [
            _compute_smoothed_loss(margins + step_sizes * margin_deltas, width, copies)
            for step_sizes in step_size_chunks
        ]
    )


def compute_final_loss(
    signed: np.ndarray, weights: np.ndarray, copies: np.ndarray | float = 1.0
) -> float:
    """Return the smoothed loss for the narrowest band."""
    return _compute_smoothed_loss(signed @ weights, BAND_WIDTHS[-1], copies)


def _compute_smoothed_loss(
    margins: np.ndarray, width: float, copies: np.ndarray | float = 1.0
) -> np.ndarray:
    slack = np.maximum(1 - margins, 0)
    clipped_slack = np.minimum(slack, width)
    return (copies * (slack - clipped_slack + clipped_slack**2 / (2 * width))).sum(
        axis=-1
    )
