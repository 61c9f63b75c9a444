"""Noisy-OR multiple-instance learning: fit an instance-level model from bag-level labels.

An instance with cues is positive with probability sigmoid(bias + sum of cue weights), and one
without is negative. A bag is positive if any instance is, or else with a small leak probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, greatest, lit, log, when

# Fraction of the minimum gain needed to stay a candidate, as gains can grow when cues are added.
CANDIDATE_FRACTION = 0.1

_TRIAL_STRENGTHS = (0.2, 0.6, 0.95)
_TRIAL_HAZARDS = [-math.log1p(-strength) for strength in _TRIAL_STRENGTHS]
_ERASURES, _LATER_GAIN_PER_POSITIVE = 3, 0.04
_PRIOR_BIAS = -4.0
_PRIOR_LEAK = -5.0
_PRIOR_VARIANCE = 4.0
# Cap the leak so a bag without cues is more likely negative, however many bags are unexplained.
_MAX_LEAK_LOGIT = -1.0
_STEPS, _STEP_SIZE = 300, 0.5


def hazard(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to hazards, -log P(negative), which are additive under noisy-OR."""
    return np.logaddexp(0.0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to positive-class probabilities."""
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class Bags:
    """Training data: bag labels, the instance-to-bag mapping, and (instance, cue) pairs."""

    labels: np.ndarray
    bag_of: np.ndarray
    instances: np.ndarray
    cues: np.ndarray


@dataclass(frozen=True)
class NoisyOr:
    """Model parameters: one weight per cue, plus the instance bias and bag leak as logits."""

    weights: np.ndarray
    bias: float
    leak: float

    def hazards(
        self, instances: np.ndarray, cues: np.ndarray, n_instances: int
    ) -> np.ndarray:
        """Compute each instance's hazard from (instance, cue) pairs."""
        logits = self.bias + np.bincount(instances, self.weights[cues], n_instances)
        return np.where(
            np.bincount(instances, minlength=n_instances) > 0, hazard(logits), 0.0
        )

    def bag_hazards(
        self, hazards: np.ndarray, bag_ids: np.ndarray, n_bags: int
    ) -> np.ndarray:
        """Combine instance hazards and the leak into one noisy-OR hazard per bag."""
        return hazard(self.leak) + np.bincount(bag_ids, hazards, n_bags)


def _log_likelihood(labels: np.ndarray, hazards: np.ndarray) -> np.ndarray:
    return np.where(labels, np.log(probability(hazards)), -hazards)


def baseline_hazard(n_positive: float, n_bags: float) -> float:
    """Return the hazard for the observed positive rate, smoothed to avoid 0 and infinity."""
    return -math.log1p(-(n_positive + 1) / (n_bags + 2))


def single_cue_gain(label: Column, count: Column, base_hazard: float) -> Column:
    """Aggregate the bags containing a cue into its log-likelihood gain at the best trial strength.

    ``count`` is the cue's frequency in a bag's instances. Every bag starts from ``base_hazard``.
    """

    def log_likelihood(hazards: Column) -> Column:
        return when(label, log(-expm1(-hazards))).otherwise(-hazards)

    base_ll = log_likelihood(lit(base_hazard))
    gains = (
        F.sum(log_likelihood(base_hazard + count * h) - base_ll) for h in _TRIAL_HAZARDS
    )
    return greatest(*gains)


def _select_cues(
    bags: Bags, n_cues: int, max_cues: int, min_gain: float
) -> dict[int, float]:
    """Select cues greedily by log-likelihood gain, each at its best trial strength.

    A bag already explained by one cue adds little gain to the others, which excludes neutral
    words that merely co-occur with a cue.
    """
    pair_keys = bags.bag_of[bags.instances].astype(np.int64) << 32 | bags.cues
    pairs, counts = np.unique(pair_keys, return_counts=True)
    bag, cue = np.divmod(pairs, 2**32)
    cue_hazards = np.zeros(len(bags.labels))
    selected = {}
    while len(cue) and len(selected) < max_cues:
        unexplained = np.exp(-cue_hazards)
        hazards = cue_hazards + baseline_hazard(
            unexplained[bags.labels].sum(), unexplained.sum()
        )
        labels, base_ll = bags.labels[bag], _log_likelihood(bags.labels, hazards)[bag]
        trial_lls = (
            _log_likelihood(labels, hazards[bag] + counts * h) for h in _TRIAL_HAZARDS
        )
        gains = np.array(
            [np.bincount(cue, trial_ll - base_ll, n_cues) for trial_ll in trial_lls]
        )
        trial, best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[trial, best] < min_gain:
            break
        selected[best] = _TRIAL_STRENGTHS[trial]
        cue_hazards[bag[cue == best]] += counts[cue == best] * _TRIAL_HAZARDS[trial]
        is_candidate = (cue != best) & (
            gains.max(axis=0) > min_gain * CANDIDATE_FRACTION
        )[cue]
        bag, cue, counts = bag[is_candidate], cue[is_candidate], counts[is_candidate]
    return selected


def _select_cues_with_erasure(
    bags: Bags, n_cues: int, max_cues: int, min_gain: float
) -> dict[int, float]:
    """Select cues, remove the instances containing them, and repeat on the remainder.

    This finds cues that are predictive alone but always co-occur with others in training. Later
    rounds require broad support, or any rare word in a heavily duplicated bag would qualify.
    """
    selected = {}
    for _ in range(_ERASURES + 1):
        selected |= (
            new_cues := _select_cues(bags, n_cues, max_cues - len(selected), min_gain)
        )
        if not new_cues:
            break
        remaining = ~np.isin(
            bags.instances, bags.instances[np.isin(bags.cues, list(new_cues))]
        )
        bags = Bags(
            bags.labels, bags.bag_of, bags.instances[remaining], bags.cues[remaining]
        )
        min_gain = max(min_gain, _LATER_GAIN_PER_POSITIVE * bags.labels.sum())
    return selected


def gradient(model: NoisyOr, bags: Bags) -> np.ndarray:
    """Return the log-likelihood gradient with respect to the weights, bias and leak."""
    hazards = model.hazards(bags.instances, bags.cues, len(bags.bag_of))
    bag_hazards = model.bag_hazards(hazards, bags.bag_of, len(bags.labels))
    bag_grad = bags.labels / probability(bag_hazards) - 1
    logit_grad = bag_grad[bags.bag_of] * probability(hazards)
    weight_grad = np.bincount(bags.cues, logit_grad[bags.instances], len(model.weights))
    return np.append(
        weight_grad,
        [logit_grad.sum(), bag_grad.sum() * probability(hazard(model.leak))],
    )


def fit(
    bags: Bags, n_cues: int, max_cues: int, min_gain: float
) -> tuple[np.ndarray, NoisyOr]:
    """Select from cues 0 to ``n_cues`` - 1, then fit them jointly by AdaGrad ascent.

    A Gaussian prior regularises each weight towards its trial strength.
    Returns the selected cues in ascending order and the model fitted on them.
    """
    cue_strengths = _select_cues_with_erasure(bags, n_cues, max_cues, min_gain)
    selected = np.array(sorted(cue_strengths), np.int64)
    is_selected = np.isin(bags.cues, selected)
    reindexed_cues = np.searchsorted(selected, bags.cues[is_selected])
    bags = Bags(bags.labels, bags.bag_of, bags.instances[is_selected], reindexed_cues)

    strengths = np.array([cue_strengths[cue] for cue in selected])
    prior = np.append(
        np.log(strengths / (1 - strengths)) - _PRIOR_BIAS, [_PRIOR_BIAS, _PRIOR_LEAK]
    )
    params = prior
    sum_sq_grad = np.full(len(prior), 1e-8)
    for _ in range(_STEPS):
        grad = gradient(NoisyOr(params[:-2], *params[-2:]), bags)
        grad -= (params - prior) / _PRIOR_VARIANCE
        sum_sq_grad += grad**2
        params = params + _STEP_SIZE * grad / np.sqrt(sum_sq_grad)
    return selected, NoisyOr(params[:-2], params[-2], min(params[-1], _MAX_LEAK_LOGIT))
