"""Aggregates: ordered string folds, a named SQL average, and a typed aggregator.

The typed aggregator combines partial results before the shuffle. An ordered fold and the
named average gather their group in one task; see there for large groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import mul

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf


def string_agg(value: str, sep: str, order: Sequence[str]) -> Column:
    """Non-null strings of a group joined by ``sep``, in the order of ``order``.

    SQL ``listagg ... WITHIN GROUP``: null when the group has no non-null value.
    """
    sep_sql = sep.replace("'", "''")
    order_sql = ", ".join(f"`{o}`" for o in order)
    return F.expr(f"listagg(`{value}`, '{sep_sql}') WITHIN GROUP (ORDER BY {order_sql})")


# ------------------------------------------------------------------ named SQL average

@arrow_udf(T.DoubleType())
def _average_long(values: pa.Array, *counts: pa.Array) -> float:
    held = values.is_valid()
    for count in counts:
        held = pc.and_(held, count.is_valid())
    numbers = values.filter(held).to_pylist()
    if not counts:
        return sum(numbers) / len(numbers) if numbers else None
    times = counts[0].filter(held).to_pylist()
    rows = sum(times)
    return sum(map(mul, numbers, times)) / rows if rows else None


def register_average_long(spark: SparkSession, name: str = "average_long") -> str:
    """Register the SQL aggregate ``name(value)``: the mean of non-null whole numbers.

    Sums are exact at any size; without non-null values the mean is null. A whole group
    reaches one Python task, so for large groups count equal values first and call
    ``name(value, count)``, where each value stands for ``count`` rows.
    """
    spark.udf.register(name, _average_long)
    return name


# ------------------------------------------------------------------ typed aggregator

@dataclass(frozen=True)
class Aggregator:
    """A zero / reduce / merge / finish aggregator over DataFrame columns.

    ``reduce`` maps one row to its buffer fields (the contribution of one input),
    ``merge`` names the Spark aggregate that combines buffers (``sum``, ``min``,
    ``max``), ``zero`` is the buffer of an empty group and ``finish`` turns the merged
    buffer into the result. Spark runs merge partially on each partition and again
    after the shuffle, which is the distributed form of reduce-then-merge.
    """
    reduce: dict[str, Callable[[], Column]]
    merge: dict[str, Callable[[Column], Column]]
    zero: dict[str, Column]
    finish: Callable[[dict[str, Column]], Column]

    def apply(self, df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
        buffers = df.select(*keys, *[fn().alias(name) for name, fn in self.reduce.items()])
        merged = buffers.groupBy(*keys).agg(
            *[F.coalesce(self.merge[name](F.col(name)), self.zero[name]).alias(name)
              for name in self.reduce])
        return merged.select(*keys, self.finish({n: F.col(n) for n in self.reduce}).alias(out))


def average_aggregator(value: str) -> Aggregator:
    """Mean of the non-null values of ``value``: buffer (sum, count)."""
    v = F.col(value).cast("double")
    return Aggregator(
        reduce={"_sum": lambda: F.coalesce(v, F.lit(0.0)),
                "_count": lambda: F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")},
        merge={"_sum": F.sum, "_count": F.sum},
        zero={"_sum": F.lit(0.0), "_count": F.lit(0).cast("long")},
        finish=lambda b: F.when(b["_count"] > 0, b["_sum"] / b["_count"]),
    )
