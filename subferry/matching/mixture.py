"""Unsupervised mixture model of agreement between account pairs (Fellegi and Sunter 1969; Winkler 1993).

Each pair belongs to one of three latent classes: same person, same household, or unrelated. Without the
household class, a shared address and phone would be mistaken for proof of identity. Comparisons are
conditionally independent given the class. Fitting needs only the pair count for each agreement pattern.
"""

from dataclasses import dataclass

import numpy as np

# An agreement pattern is a bitmask with one bit set for each field on which a pair agrees.
FIELD_BITS = {"given_name": 1, "family_name": 2, "address": 4, "email": 8, "phone": 16}
CONTACT_FIELDS = ("address", "email", "phone")
BOTH_NAMES = FIELD_BITS["given_name"] | FIELD_BITS["family_name"]
# Set for a fuzzy name match: the names do not agree on both parts but differ only by a typo.
NEAR_NAME = 32
PATTERNS = np.arange(2 * NEAR_NAME)
POSSIBLE_PATTERNS = PATTERNS[
    (PATTERNS < NEAR_NAME) | (PATTERNS & BOTH_NAMES != BOTH_NAMES)
].tolist()

# The outcome of each comparison in each pattern. Given and family names are too correlated to treat as
# independent, so they form one comparison with five outcomes: neither, given, family, both or fuzzy.
_OUTCOMES = {
    "name": np.where(PATTERNS & NEAR_NAME, 4, PATTERNS & BOTH_NAMES),
    **{field: PATTERNS // FIELD_BITS[field] % 2 for field in CONTACT_FIELDS},
}

# Prior outcome probabilities for the same-person and household classes. They anchor the meaning of each
# class and count as _PRIOR_WEIGHT observed pairs, which matters only for tiny inputs.
_PRIORS = {
    "name": [[0.01, 0.02, 0.02, 0.85, 0.1], [0.6, 0.01, 0.388, 0.001, 0.001]],
    "address": [[0.2, 0.8], [0.2, 0.8]],
    "email": [[0.5, 0.5], [0.8, 0.2]],
    "phone": [[0.5, 0.5], [0.7, 0.3]],
}
_PRIOR_WEIGHT = 5
_PRIOR_PAIRS_PER_ACCOUNT = 0.05
_ITERATIONS = 500
_PERSON, _HOUSEHOLD, _STRANGERS = range(3)


@dataclass(frozen=True)
class PairMixture:
    """The number of ``pairs`` and the base-2 ``log_odds`` of a same-person match, indexed by agreement pattern."""

    pairs: list[float]
    log_odds: list[float]


def _exact_pattern_counts(cumulative_counts: dict[int, float]) -> np.ndarray:
    """Convert counts of pairs agreeing on at least each pattern to exact counts, by inclusion-exclusion."""
    counts = np.array(
        [cumulative_counts.get(pattern, 0.0) for pattern in PATTERNS], dtype=float
    )
    for bit in (*FIELD_BITS.values(), NEAR_NAME):
        without_bit = PATTERNS[PATTERNS & bit == 0]
        counts[without_bit] -= counts[without_bit | bit]
    return counts.clip(min=0)


def fit_mixture(cumulative_counts: dict[int, float], num_accounts: int) -> PairMixture:
    """Fit the model by expectation-maximization, given the number of pairs agreeing on at least each pattern."""
    pair_counts = _exact_pattern_counts(
        {0: num_accounts * (num_accounts - 1) / 2, **cumulative_counts}
    )
    priors = {}
    for field, outcomes in _OUTCOMES.items():
        marginal_counts = np.bincount(outcomes, pair_counts) + 0.5
        priors[field] = np.vstack(
            [_PRIORS[field], marginal_counts / marginal_counts.sum()]
        )
    outcome_probs = dict(priors)
    class_sizes = (
        np.array([_PRIOR_PAIRS_PER_ACCOUNT * num_accounts] * 2 + [pair_counts.sum()])
        + 1
    )

    for _ in range(_ITERATIONS):
        likelihoods = np.prod(
            [
                outcome_probs[field][:, outcomes]
                for field, outcomes in _OUTCOMES.items()
            ],
            axis=0,
        )
        expected = class_sizes[:, None] * likelihoods
        class_counts = pair_counts * expected / expected.sum(axis=0)
        class_sizes = class_counts.sum(axis=1) + 1
        for field, outcomes in _OUTCOMES.items():
            smoothed = (
                np.array([np.bincount(outcomes, counts) for counts in class_counts])
                + _PRIOR_WEIGHT * priors[field]
            )
            outcome_probs[field] = smoothed / smoothed.sum(axis=1, keepdims=True)

    log_odds = np.log2(
        expected[_PERSON] / (expected[_HOUSEHOLD] + expected[_STRANGERS])
    )
    return PairMixture(pair_counts.tolist(), log_odds.tolist())
