"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables serving each dish, so that count
is sampled directly (Buntine and Hutter, 2012). In a restaurant with discount ``d``, strength ``s`` and ``T``
tables, sample ``g`` from Gamma(``s / d + T``). Given ``g``, the dishes are independent, and the ``c`` customers
of a dish with parent probability ``p`` occupy ``t`` tables with probability proportional to
``S(c, t) (d g p) ** t``, where ``S`` is the generalised Stirling number. This module calls ``d g p`` the rate.
"""

from dataclasses import dataclass

import numpy as np

from sparksieve.llm.arrays import run_offsets

# Stirling numbers are tabulated up to this customer count. Larger counts use a saddle-point approximation.
TABULATED_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYorParams:
    """The ``discount`` and ``strength`` shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must be between 0 and 1, and the strength positive"
            )

    def draw_scale(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the factor that converts a parent probability to a rate, given each restaurant's table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count for each dish."""
        tables = np.minimum(customers, 1)
        rates = np.maximum(rates, 1e-30)
        small_idx = np.flatnonzero((customers > 1) & (customers <= TABULATED_CUSTOMERS))
        small_idx = small_idx[
            np.argsort(customers[small_idx].astype(np.int16), kind="stable")
        ]
        stirling = self.log_stirling(TABULATED_CUSTOMERS)
        runs = run_offsets(customers[small_idx])
        for start, stop in zip(runs, runs[1:]):
            dishes = small_idx[start:stop]
            count = customers[small_idx[start]]
            log_weights = stirling[count, 1 : count + 1, None] + np.arange(count)[
                :, None
            ] * np.log(rates[dishes])
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
        is_large = customers > TABULATED_CUSTOMERS
        tables[is_large] = self._draw_for_crowds(
            customers[is_large], rates[is_large], rng
        )
        return tables

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Tabulate the log of ``S(c, t)``, the total weight of all seatings of ``c`` customers at ``t`` tables."""
        log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_weights[0, 0] = 0
        for customers in range(max_customers):
            log_weights[customers + 1, 1:] = log_weights[customers, :-1]
            tables = np.arange(1, customers + 1)
            log_join_weights = log_weights[customers, tables] + np.log(
                customers - self.discount * tables
            )
            log_weights[customers + 1, tables] = np.logaddexp(
                log_weights[customers + 1, tables], log_join_weights
            )
        return log_weights

    def _draw_for_crowds(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for large customer counts as 1 plus a beta-binomial with saddle-point mean and variance.

        The saddle point is the exponential tilt ``1 - gap`` of the table sizes at which the expected number of
        customers joining the first table or any other equals the number of remaining customers.
        """
        low = np.full(len(rates), -60.0)
        high = np.zeros(len(rates))
        remaining = customers - 1
        for _ in range(50):
            gap = np.exp(middle := (low + high) / 2)
            mean_first = (1 - self.discount) * (1 - gap) / gap
            mean_others = rates * (1 - gap) * gap ** (self.discount - 1)
            exceeds_target = mean_first + mean_others > remaining
            low = np.where(exceeds_target, middle, low)
            high = np.where(exceeds_target, high, middle)
        variance = mean_others * (1 + mean_first) + mean_first / gap
        skew = mean_others * (1 + mean_first) ** 2 + mean_first / gap * (
            mean_others + (2 - gap) / gap
        )
        correction = mean_others / variance * (skew / variance - 1 - mean_first) / 2
        mean = np.minimum(
            rates / self.discount * (1 - gap**self.discount) + correction, remaining
        )
        variance_reduction = mean_others**2 / variance
        trials = np.clip(
            np.floor(mean**2 / variance_reduction), np.ceil(mean), remaining
        )
        prob = np.clip(mean / trials, 1e-30, 1 - 1e-12)
        overdispersion = (
            (mean - variance_reduction) / (mean * (1 - prob)) - 1
        ) / trials
        concentration = 1 / np.clip(overdispersion, 1e-15, 0.5) - 1
        return 1 + rng.binomial(
            trials.astype(np.int64),
            rng.beta(prob * concentration, (1 - prob) * concentration),
        )

    def own_share(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
    ) -> np.ndarray:
        """Return the probability that the next customer joins one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(
        self, total_tables: np.ndarray | int, total_customers: np.ndarray | int
    ) -> np.ndarray:
        """Return the backoff weight: the probability of a new table, whose dish is sampled from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )
