"""Column expressions for damping, quantizing and formatting ranks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# PageRank defaults: the damping factor (probability of following a link) and the initial rank.
DAMPING = 0.85
SEED_RANK = 1.0

# Reports truncate ranks to five decimals, then round to four in a 12-character field.
RANK_SCALE = 100_000
RANK_WIDTH = 12

# Ranks in early iterations are short decimals, and summation order can leave them one bit off.
# Adding this tolerance before truncating makes the result independent of partitioning.
TRUNCATION_EPSILON = 1e-6


def restart_probability(damping: float) -> float:
    """Compute ``1 - damping`` in decimal, so that 0.85 gives 0.15 and not 0.15000000000000002."""
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    return float(1 - Decimal(str(damping)))


def damped(contribution_sum: Column, damping: float = DAMPING) -> Column:
    """Compute a node's damped rank from the sum of its incoming rank contributions."""
    return restart_probability(damping) + damping * contribution_sum


def quantize_rank(rank: Column) -> Column:
    """Quantize a rank to integer units of 1e-5 for sorting and display in reports."""
    return F.floor(rank * RANK_SCALE + TRUNCATION_EPSILON)


def format_rank(rank_e5: Column) -> Column:
    """Round half up to four decimals and left-pad, using integer arithmetic to stay exact."""
    rank_e4 = _integer_divide(F.abs(rank_e5) + 5, 10)
    text = F.concat(
        F.when(rank_e5 < 0, "-").otherwise(""),
        _integer_divide(rank_e4, 10_000).cast("string"),
        F.lit("."),
        F.lpad((rank_e4 % 10_000).cast("string"), 4, "0"),
    )
    return F.lpad(text, F.greatest(F.length(text), F.lit(RANK_WIDTH)), " ")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
