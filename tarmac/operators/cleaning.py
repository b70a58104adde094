"""Row and column cleaning operators for flight tables.

All operators take and return DataFrames and name columns by argument, so
they apply to any table with the relevant columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.broadcasts import broadcast_dimension
from tarmac.schemas import LABEL, LABEL_HIGH, LABEL_LOW, LEAKAGE_COLUMNS
from tarmac.session import cut_lineage


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_leakage(df: DataFrame, cols: Iterable[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Remove the columns known only after landing."""
    return df.drop(*cols)


def project_columns(df: DataFrame, keep: Iterable[str] | None = None,
                    drop: Iterable[str] | None = None) -> DataFrame:
    if keep is not None:
        df = df.select(*keep)
    if drop is not None:
        df = df.drop(*drop)
    return df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns by name; a value that does not convert becomes null."""
    return df.withColumns({n: F.col(n).try_cast(t) for n, t in types.items()})


# Narrow storage types for calendar, clock and delay columns.
NARROW_TYPES = {
    "Month": "smallint", "DayofMonth": "smallint", "DayOfWeek": "smallint",
    "DepTime": "smallint", "CRSDepTime": "smallint",
    "DepDelay": "float", "ArrDelay": "float", "Distance": "float",
}

_SMALLINT_RANGE = (-32768, 32767)
_FLOAT_MAX = 3.4028234663852886e38


def downcast_columns(df: DataFrame, types: Mapping[str, str] = NARROW_TYPES) -> DataFrame:
    """Store columns in narrower types; a value out of the target range becomes null."""
    out = {}
    for name, target in types.items():
        c = F.col(name)
        if target == "smallint":
            lo, hi = _SMALLINT_RANGE
            out[name] = F.when((c >= lo) & (c <= hi), c.try_cast("smallint")).cast("smallint")
        elif target == "float":
            out[name] = F.when(F.abs(c) <= _FLOAT_MAX, c.cast("float")).cast("float")
        else:
            out[name] = c.try_cast(target)
    return df.withColumns(out)


def completed_flights(df: DataFrame, flags: Iterable[str] = ("Cancelled", "Diverted")) -> DataFrame:
    """Flights that neither were cancelled nor diverted; a null flag drops the row."""
    cond = None
    for f in flags:
        c = F.col(f) == 0
        cond = c if cond is None else cond & c
    return df.filter(cond)


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = None
    for name in cols:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def rows_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is null (or NaN)."""
    return df.filter(is_missing(df, col))


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with any null (or NaN) in ``subset`` (all columns by default)."""
    names = list(subset) if subset is not None else df.columns
    cond = None
    for n in names:
        c = ~is_missing(df, n)
        cond = c if cond is None else cond & c
    return df.filter(cond) if cond is not None else df


def fill_numeric(df: DataFrame, value: float = 0, exclude: Iterable[str] = ()) -> DataFrame:
    """Replace nulls and NaN in numeric columns with ``value``; text is untouched."""
    skip = set(exclude)
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in skip]
    return df.fillna(value, subset=numeric) if numeric else df


def trim_outliers(df: DataFrame, col: str = LABEL, lo: float = LABEL_LOW,
                  hi: float = LABEL_HIGH, inclusive: bool = False) -> DataFrame:
    """Keep rows with ``col`` inside (lo, hi), or [lo, hi] when ``inclusive``; nulls go."""
    c = F.col(col)
    cond = c.between(lo, hi) if inclusive else (c > lo) & (c < hi)
    return df.filter(cond)


def one_per_record(df: DataFrame, key: str = "RecordId") -> DataFrame:
    """Keep one row per record key.

    Repeated deliveries of a record are identical in every column, so which
    copy survives does not matter.  This is one shuffle on the key.  Rows are
    shuffled first, as Spark would otherwise sort every part of the input
    whole in memory to find the few repeats in it.
    """
    return df.repartition(key).dropDuplicates([key])


def route_lookup(df: DataFrame, origin: str, dest: str) -> DataFrame:
    """Flights of one directed route."""
    return df.filter((F.col("Origin") == origin) & (F.col("Dest") == dest))


def unrecoverable_routes(df: DataFrame, col: str = "Distance") -> DataFrame:
    """Directed routes where neither direction has any row with a value in ``col``."""
    per_route = df.groupBy("Origin", "Dest").agg(
        F.count(F.when(~is_missing(df, col), 1)).alias("known"))
    reverse = per_route.select(F.col("Origin").alias("Dest"), F.col("Dest").alias("Origin"),
                               F.col("known").alias("reverse_known"))
    both = per_route.join(reverse, ["Origin", "Dest"], "left")
    return both.filter((F.col("known") == 0) & F.coalesce(F.col("reverse_known") == 0, F.lit(True))
                       ).select("Origin", "Dest")


def route_exclude(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Remove flights on the given directed routes (an anti join on Origin, Dest)."""
    return df.join(broadcast_dimension(cut_lineage(routes)), ["Origin", "Dest"], "left_anti")


def impute_by_route(df: DataFrame, col: str = "Distance", reverse: bool = True,
                    source_col: str | None = "filled_from",
                    donors: DataFrame | None = None) -> DataFrame:
    """Fill ``col`` from other flights on the same route, then the reverse route.

    The donor value is the smallest known value on the route among the rows
    of ``donors`` (``df`` itself by default).  The route table holds one row
    per directed route and is broadcast if its size allows; ``source_col`` records where
    each value came from: 'own', 'route', 'reverse' or null.
    """
    pool = df if donors is None else donors
    known = pool.filter(~is_missing(pool, col))
    route_min = cut_lineage(known.groupBy("Origin", "Dest").agg(F.min(col).alias("_route_value")))
    out = df.join(broadcast_dimension(route_min), ["Origin", "Dest"], "left")
    fill = F.coalesce(F.when(~is_missing(df, col), F.col(col)), F.col("_route_value"))
    source = (F.when(~is_missing(df, col), "own")
              .when(F.col("_route_value").isNotNull(), "route"))
    if reverse:
        rev = route_min.select(F.col("Origin").alias("Dest"), F.col("Dest").alias("Origin"),
                               F.col("_route_value").alias("_reverse_value"))
        out = out.join(broadcast_dimension(rev), ["Origin", "Dest"], "left")
        fill = F.coalesce(fill, F.col("_reverse_value"))
        source = source.when(F.col("_reverse_value").isNotNull(), "reverse")
    cols = {col: fill}
    if source_col:
        cols[source_col] = source
    return out.withColumns(cols).drop("_route_value", "_reverse_value")
