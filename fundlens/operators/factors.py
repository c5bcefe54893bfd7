"""The main common factors behind the daily returns of all securities.

The covariance matrix of all securities is never built. Its factors follow from the much
smaller matrix of days: with X the returns (one row for each day, one column for each
security), an eigenvector u of X X' gives the eigenvector X' u of X' X for the same value.
X X' is a sum over securities, which tasks add up in parts, and has at most one row for each
day of the look-back window, however many securities there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date, asset_class
from fundlens.operators.returns import carried_returns
from fundlens.session import materialize


def centred_returns(t, end, time_frame: str = "12M") -> DataFrame:
    """``security_id``, ``x`` (its return less its mean for each day, 0 where it has none) and
    ``known`` (whether it has one), over the days on which any security is priced.

    Prices of 0 or less are missing. Cash, and securities without any return, are left out.
    """
    first = F.add_months(as_date(end), -config.horizon_months(time_frame))
    prices = t.prices.where(
        (F.col("source_id") == config.SOURCE_DEFAULT) & (F.col("price_type_id") == config.PRICE_LAST)
        & F.col("date").between(first, as_date(end)) & (F.col("price") > 0) & (asset_class() != config.CLASS_CASH)
    ).join(t.securities.select("security_id"), "security_id", "left_semi").select("security_id", "date", "price")
    grid = prices.agg(F.sort_array(F.collect_set("date")).alias("days"))  # one row
    rows = prices.select("security_id").distinct().join(F.broadcast(grid)).select("security_id", F.explode("days").alias("date"))
    returns = carried_returns(rows.join(prices, ["security_id", "date"], "left"), ["security_id"])
    series = returns.groupBy("security_id").agg(
        F.avg("ret").alias("mean"), F.array_sort(F.collect_list(F.struct("date", "ret"))).alias("days")
    )
    return series.where("mean is not null").select(
        "security_id",
        F.expr("transform(days, d -> coalesce(d.ret - mean, 0D))").alias("x"),
        F.expr("transform(days, d -> d.ret is not null)").alias("known"),
    )


def _day_products(series: DataFrame) -> np.ndarray:
    """X X': the products of any two days, summed up over all securities."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["day", "row"])

    parts = series.select("x").mapInArrow(products, "day long, row array<double>")
    sums = parts.select("day", F.posexplode("row").alias("other", "part")).groupBy("day", "other").agg(F.sum("part").alias("s"))
    found = sums.toPandas()  # one row for each two days
    matrix = np.zeros((int(found["day"].max()) + 1,) * 2) if len(found) else np.zeros((0, 0))
    matrix[found["day"], found["other"]] = found["s"]
    return matrix


def risk_factors(t, end, k: int = 5, time_frame: str = "12M") -> DataFrame:
    """Loadings of all securities on the ``k`` factors that explain most of their variance.

    ``variance`` is the factor's, ``variance_share`` its part of the sum of all securities'
    variances. Loadings of a factor have length 1 in all and are positive where they are
    largest. There are fewer factors if the returns have fewer directions.
    """
    series = materialize(centred_returns(t, end, time_frame))
    products = _day_products(series)
    known = series.select(F.posexplode("known").alias("day", "known")).where("known").select("day").distinct().count()
    values, vectors = np.linalg.eigh(products) if len(products) else (np.zeros(0), products)
    order = [i for i in np.argsort(-values)[:k] if values[i] > 1e-12 * values.max()]
    if known < 2:
        order = []
    factors = [
        F.struct(
            F.lit(number).alias("factor"),
            F.aggregate(
                F.zip_with("x", F.lit((vectors[:, i] / np.sqrt(values[i])).tolist()), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v
            ).alias("loading"),
            F.lit(float(values[i] / (known - 1))).alias("variance"),
            F.lit(float(values[i] / np.trace(products))).alias("variance_share"),
        )
        for number, i in enumerate(order, 1)
    ]
    kind = "array<struct<factor:int,loading:double,variance:double,variance_share:double>>"
    loaded = materialize(series.select("security_id", F.explode(F.array(*factors).cast(kind)).alias("f")).select("security_id", "f.*"))
    turn = loaded.groupBy("factor").agg(F.signum(F.max_by("loading", F.struct(F.abs("loading"), "security_id"))).alias("sign"))
    return loaded.join(F.broadcast(turn), "factor").select(
        "factor", "security_id", (F.col("loading") * F.col("sign")).alias("loading"), "variance", "variance_share"
    )
