"""General array expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    An expression used inside an array lambda is otherwise re-evaluated for every element, which
    is quadratic in the length of a document.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_from_template(template: str, items: Iterable[object]) -> Column:
    """Build an array with one SQL expression per item.

    Example: ``array_from_template("sum(mass[{}])", range(k))``.
    """
    return expr(f"array({', '.join(template.format(item) for item in items)})")


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_value_counts(values: Column) -> Column:
    """Return ``(first position, value, n)`` for each distinct value, in ascending value order."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_starts = array_compact(
            transform(
                sorted_values,
                lambda x, i: when(
                    ~x.value.eqNullSafe(get(sorted_values, i - 1).value), i
                ),
            )
        )
        return bind_once(
            run_starts,
            lambda starts: transform(
                starts,
                lambda start, i: struct(
                    sorted_values[start].position.alias("position"),
                    sorted_values[start].value.alias("value"),
                    (coalesce(get(starts, i + 1), size(sorted_values)) - start).alias(
                        "n"
                    ),
                ),
            ),
        )

    indexed_values = transform(
        values, lambda x, i: struct(x.alias("value"), i.alias("position"))
    )
    return bind_once(sort_array(indexed_values), run_length_encode)
