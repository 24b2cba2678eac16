"""General-purpose column expression helpers."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a select expression that downstream filters reuse rather than recompute.

    Predicate pushdown through a projection inlines the expression into the filter once per
    reference. Spark cannot push the filter below a generator, so this uses a single-row generator.
    """
    return F.explode(F.array(column))


def array_literal(values: Sequence, element_type: str = "double") -> Column:
    """Build an array from one JSON literal, since ``lit`` creates an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_BITS)
