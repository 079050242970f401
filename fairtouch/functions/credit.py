"""Shapley credit allocation.

A conversion requires every channel in its path, so the path is a unanimity game and each of its k
distinct channels has the Shapley value 1/k (Shapley, "A Value for n-Person Games", 1953). A channel
that occurs f times splits its value evenly among its touches, which receive 1/(k*f) each.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Counting by linear search is fastest on typical paths, but is quadratic in path length.
_MAX_SEARCH_PATH_LENGTH = 48

# `transform(array(x), name -> ...)[0]` evaluates `x` once and binds it to `name`.
_CREDIT_BY_SEARCH_SQL = """
transform(array(size(array_distinct({channels}))), _k -> IF(
  _k = size({channels}),
  array_repeat(try_divide(1D, _k), _k),
  transform({channels}, _c -> 1D / _k / (size({channels}) - size(array_remove({channels}, _c))))
))[0]"""

# Sorting groups equal channels into k runs, and the run containing a touch has length f.
_CREDIT_BY_SORT_SQL = """
transform(array(sort_array(transform({channels}, (_c, _i) -> struct(_c AS c, _i AS i)))), _sorted ->
  transform(
    array(filter(sequence(0, size(_sorted)),
                 _j -> NOT get(_sorted, _j).c <=> get(_sorted, _j - 1).c)),
    _borders -> sort_array(flatten(
      transform(sequence(1, size(_borders) - 1), _run ->
        transform(sequence(_borders[_run - 1], _borders[_run] - 1), _j -> struct(
          _sorted[_j].i AS i,
          1D / (size(_borders) - 1) / (_borders[_run] - _borders[_run - 1]) AS credit)))
    )).credit
  )[0]
)[0]"""


def touch_credits_sql(channels: str) -> str:
    """Build the SQL for :func:`touch_credits`. ``channels`` names a column or lambda variable."""
    template = f"IF(size({{channels}}) <= {_MAX_SEARCH_PATH_LENGTH}, {_CREDIT_BY_SEARCH_SQL}, {_CREDIT_BY_SORT_SQL})"
    return template.format(channels=channels)


def touch_credits(channels: str) -> Column:
    """Compute each touch's credit in path order: ``[A, B, A]`` gives ``[0.25, 0.5, 0.25]``."""
    return expr(touch_credits_sql(f"`{channels}`"))
