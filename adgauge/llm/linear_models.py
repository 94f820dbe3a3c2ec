"""Newton's method solvers for a linear SVM and Platt scaling, for features that fit in memory."""

import numpy as np

_MAX_ITERATIONS = 50
_ROWS_PER_BLOCK = 4096


def fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss (Chapelle, 2007) and return its weights and bias.

    Each iteration solves least squares on the rows inside the margin, until that set is stable.
    """
    signs = np.where(labels, 1, -1).astype(np.float32)
    penalty = np.diag([1.0] * features.shape[1] + [1e-6])
    solution = np.zeros(len(penalty))

    def hinge_losses(params: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - signs * decision_values(features, params[:-1], params[-1]), 0
        )

    def objective(params: np.ndarray) -> float:
        return params @ penalty @ params + sample_weights @ hinge_losses(params) ** 2

    for _ in range(_MAX_ITERATIONS):
        hessian = penalty.copy()
        rhs = np.zeros(len(penalty))
        support = np.flatnonzero(hinge_losses(solution))
        for rows in np.array_split(support, 1 + len(support) // _ROWS_PER_BLOCK):
            sqrt_weights = np.sqrt(sample_weights[rows], dtype=np.float32)
            block = np.column_stack(
                [features[rows] * sqrt_weights[:, None], sqrt_weights]
            )
            hessian += block.T @ block
            rhs += (signs[rows] * sqrt_weights) @ block
        step = np.linalg.solve(hessian, rhs) - solution
        solution, converged = _line_search(objective, solution, step)
        if converged:
            break
    return solution[:-1], float(solution[-1])


def decision_values(
    features: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Compute `features @ weights + bias`, upcasting half-precision rows one block at a time."""
    blocks = np.array_split(features, 1 + len(features) // _ROWS_PER_BLOCK)
    return np.concatenate([block.astype(float) @ weights for block in blocks]) + bias


def fit_sigmoid(
    values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, ...], float]:
    """Fit slopes and an intercept mapping `values` to the log odds of label 1 (Platt, 1999)."""
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(labels == 0)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([values, np.ones(len(values))])
    solution = np.zeros(design.shape[1])

    def objective(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ solution)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(
            len(solution)
        )
        step = np.linalg.solve(hessian, (targets - probs) @ design)
        solution, converged = _line_search(objective, solution, step)
        if converged:
            break
    return tuple(solution[:-1].tolist()), float(solution[-1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _line_search(
    objective, params: np.ndarray, step: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Halve `step` until the objective decreases; return the new params and a convergence flag."""
    initial_loss = objective(params)
    for step_size in 0.5 ** np.arange(10):
        if (new_loss := objective(params + step_size * step)) < initial_loss:
            return params + step_size * step, new_loss > 0.9999 * initial_loss
    return params, True
