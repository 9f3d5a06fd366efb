"""Column expressions and small DataFrame helpers shared by the operators."""

from touchline.functions.common import (
    latest,
    norm,
    round_half_up,
    safe_div,
)
