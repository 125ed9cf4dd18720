"""Positive-unlabelled (PU) learning: train a binary classifier without labelled negative examples."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from roadpulse.llm.learning import Adam, Weights, init_weights, sigmoid

# Maps the scores of a positive batch and an unlabelled batch to the risk gradients with respect to their logits.
_RiskGradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_HIDDEN_UNITS = 16
_BATCH_ROWS = 384
_STEPS = 250
_PENALTY = 0.08
_MIN_PRIOR = 0.01


@dataclass(frozen=True)
class MLPClassifier:
    """Multilayer perceptron with one ReLU hidden layer and a sigmoid output."""

    weights: Weights

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(
            features @ self.weights["input"] + self.weights["input_bias"], 0
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a positive-class score between 0 and 1 for each row."""
        return sigmoid(
            (
                self.hidden(features) @ self.weights["output"]
                + self.weights["output_bias"]
            )[:, 0].astype(float)
        )


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray, seed: int = 0
) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., NeurIPS 2021).

    A positive-vs-unlabelled classifier produces out-of-fold scores. Above a threshold that only positives pass, the
    ratio of the two sets' pass rates equals the prior. The threshold with the lowest upper confidence bound is used.
    The estimate is shrunk slightly for small samples, because overestimating the prior hides negatives.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 1.0
    models = [
        _train(positive[fold::2], unlabelled[fold::2], _logistic_gradient, seed)
        for fold in (1, 0)
    ]
    positive_scores, unlabelled_scores = (
        np.sort(
            np.concatenate(
                [model.scores(rows[fold::2]) for fold, model in enumerate(models)]
            )
        )
        for rows in (positive, unlabelled)
    )
    positive_rate = 1 - np.searchsorted(positive_scores, positive_scores) / len(
        positive
    )
    unlabelled_rate = 1 - np.searchsorted(unlabelled_scores, positive_scores) / len(
        unlabelled
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * len(rows))) for rows in (positive, unlabelled)
    )
    best_idx = np.argmin((unlabelled_rate + error_bound) / positive_rate)
    return float(
        np.clip(
            (1 - error_bound / 4) * unlabelled_rate[best_idx] / positive_rate[best_idx],
            _MIN_PRIOR,
            1.0,
        )
    )


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0
) -> MLPClassifier:
    """Train a classifier by minimising the non-negative PU risk with the sigmoid loss (Kiryo et al., NeurIPS 2017).

    The loss saturates when all rows get the same label, so training warm-starts from a positive-vs-unlabelled
    classifier.
    """
    pretrained = _train(positive, unlabelled, _logistic_gradient, seed)
    return _train(
        positive,
        unlabelled,
        partial(risk_gradient, prior=prior),
        seed,
        pretrained.weights,
    )


def risk_gradient(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the prior-normalised non-negative PU risk with respect to the logits.

    The risk is ``mean(1 - positive) + max(0, mean(unlabelled) / prior - mean(positive))``. The second term estimates
    the negative-class risk without negative examples. An estimate below 0 means the model is overfitting the
    positives, so the step performs gradient ascent on that estimate instead.
    """
    grad_positive, grad_unlabelled = (
        scores * (1 - scores) / len(scores) for scores in (positive, unlabelled)
    )
    if unlabelled.mean() < prior * positive.mean():
        return grad_positive, -grad_unlabelled / prior
    return -2 * grad_positive, grad_unlabelled / prior


def _logistic_gradient(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (positive - 1) / len(positive), unlabelled / len(unlabelled)


def _train(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    grad_fn: _RiskGradient,
    seed: int,
    warm_start: Weights | None = None,
) -> MLPClassifier:
    rng = np.random.default_rng(seed)
    # A small positive set is easy to overfit, so scale the L2 penalty with the standard error of its mean.
    l2_penalty = _PENALTY / np.sqrt(len(positive))
    weights = warm_start or {
        "input": init_weights(rng, positive.shape[1], _HIDDEN_UNITS),
        "input_bias": np.zeros(_HIDDEN_UNITS, np.float32),
        "output": init_weights(rng, _HIDDEN_UNITS, 1),
        "output_bias": np.zeros(1, np.float32),
    }
    model = MLPClassifier(weights)
    optimiser = Adam(weights, _STEPS, rate=0.03, decay=0.0)
    for _ in range(_STEPS):
        batches = [
            rng.choice(rows, min(len(rows), _BATCH_ROWS), replace=False)
            for rows in (positive, unlabelled)
        ]
        rows = np.concatenate(batches)
        hidden = model.hidden(rows)
        grad_logits = np.concatenate(
            grad_fn(*map(model.scores, batches)), dtype=np.float32
        )[:, None]
        grad_hidden = grad_logits @ weights["output"].T * (hidden > 0)
        optimiser.step(
            {
                "input": rows.T @ grad_hidden + l2_penalty * weights["input"],
                "input_bias": grad_hidden.sum(axis=0),
                "output": hidden.T @ grad_logits + l2_penalty * weights["output"],
                "output_bias": grad_logits.sum(axis=0),
            }
        )
    return model
