"""Filling missing measurements from other measurements of the same station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .daily import attach, per_station


def line_fill(df: DataFrame, a: str, b: str, keys: list[str]) -> DataFrame:
    """Fill a missing ``a`` from ``b`` and vice versa with per-station least-squares lines.

    The lines of ``a`` on ``b`` and of ``b`` on ``a`` are fitted on the
    station's complete rows with the built-in regression aggregates, which
    skip rows where either value is null; on a daily table they run as
    station windows, so the table is built once.  A station with fewer than
    two complete rows, or a constant predictor, gets no line and keeps its
    nulls.  Present values never change; ``<col>_filled`` tells which were
    filled.
    """
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    a_c, b_c = F.when(both, F.col(a)), F.when(both, F.col(b))
    aggs = {
        "_n": F.count(a_c), "_var_b": F.var_pop(b_c), "_var_a": F.var_pop(a_c),
        "_slope_ab": F.regr_slope(a, b), "_icpt_ab": F.regr_intercept(a, b),
        "_slope_ba": F.regr_slope(b, a), "_icpt_ba": F.regr_intercept(b, a),
    }
    if keys:
        fitted = df.select("*", *[per_station(agg, keys).alias(name) for name, agg in aggs.items()])
    else:
        fitted = attach(df, df.agg(*[agg.alias(name) for name, agg in aggs.items()]), keys)
    ok_ab = (F.col("_n") >= 2) & (F.col("_var_b") > 0)
    ok_ba = (F.col("_n") >= 2) & (F.col("_var_a") > 0)
    joined = fitted.select(
        *df.columns,
        F.when(ok_ab, F.col("_slope_ab")).alias("_slope_ab"), F.when(ok_ab, F.col("_icpt_ab")).alias("_icpt_ab"),
        F.when(ok_ba, F.col("_slope_ba")).alias("_slope_ba"), F.when(ok_ba, F.col("_icpt_ba")).alias("_icpt_ba"),
    )
    fill_a = F.col("_icpt_ab") + F.col("_slope_ab") * F.col(b)
    fill_b = F.col("_icpt_ba") + F.col("_slope_ba") * F.col(a)
    new_a = F.coalesce(F.col(a), fill_a)
    new_b = F.coalesce(F.col(b), fill_b)
    return joined.select(
        *[c for c in df.columns if c not in (a, b)], new_a.alias(a), new_b.alias(b),
        (F.col(a).isNull() & fill_a.isNotNull()).alias(f"{a}_filled"),
        (F.col(b).isNull() & fill_b.isNotNull()).alias(f"{b}_filled"),
    )
