"""Deterministic pseudorandom numbers that any task can compute for any row.

Uses the Park-Miller minimal standard generator (CACM 31(10), 1988). Its n-th value is
`seed * 16807**n mod (2**31 - 1)`, so rows do not depend on earlier values: each row computes the
power once as its RNG state, and each column multiplies that state by its own seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.functions.literals import complex_literal

MULTIPLIER = 16807
MODULUS = 2**31 - 1
PERIOD = MODULUS - 1
# Up to this total weight, weighted sampling uses an array lookup instead of a binary search.
LOOKUP_WEIGHT_LIMIT = 2048


def state_at(n: Column) -> Column:
    """Compute `16807**n mod (2**31 - 1)` using one precomputed power per exponent byte."""
    exponent = F.pmod(n.cast("bigint"), PERIOD).cast("int")
    state = None
    for shift in range(0, 32, 8):
        powers = [pow(MULTIPLIER, byte << shift, MODULUS) for byte in range(256)]
        factor = complex_literal(powers, "array<bigint>")[
            F.shiftright(exponent, shift).bitwiseAND(255)
        ]
        state = factor if state is None else state * factor % MODULUS
    return state


def advance_state(state_col: str, steps: Column, max_steps: int) -> Column:
    """Advance the RNG state in `state_col` by a small number of `steps` (0 to `max_steps`)."""
    powers = [pow(MULTIPLIER, step, MODULUS) for step in range(max_steps + 1)]
    return F.col(state_col) * complex_literal(powers, "array<bigint>")[steps] % MODULUS


def uniform(
    seed: int, low: int, high: int, state_col: str = "state", offset: int = 0
) -> Column:
    """Sample a uniform integer in [low, high], `offset` steps after the state in `state_col`."""
    factor = seed * pow(MULTIPLIER, offset, MODULUS) % MODULUS
    return F.expr(
        f"{low} + floor({factor}L * {state_col} % {MODULUS} / {MODULUS}D * {high - low + 1})"
    )


def weighted_token(sample: Column, entries: Sequence[tuple[str, int]]) -> Column:
    """Return the first token whose cumulative weight is at least the one-based `sample`."""
    cum_weights = list(accumulate(weight for _, weight in entries))
    if cum_weights[-1] <= LOOKUP_WEIGHT_LIMIT:
        lookup_table = [token for token, weight in entries for _ in range(weight)]
        return complex_literal(lookup_table, "array<string>")[sample - 1]

    upper_bounds = complex_literal(cum_weights, "array<bigint>")
    bits = reversed(range(len(cum_weights).bit_length()))
    strides = complex_literal([1 << bit for bit in bits], "array<int>")

    def binary_search_step(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(upper_bounds, idx + stride - 1) < sample, idx + stride
        ).otherwise(idx)

    tokens = complex_literal([token for token, _ in entries], "array<string>")
    return tokens[F.aggregate(strides, F.lit(0), binary_search_step)]
