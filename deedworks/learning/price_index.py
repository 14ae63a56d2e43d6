"""Constant-quality repeat-sales price index (Bailey, Muth and Nourse, 1963)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs


def fit_repeat_sales_index(resales: DataFrame, max_price_ratio: int = 4) -> DataFrame:
    """Fit a yearly repeat-sales index per department, with its first year as base 100.

    A resale is included if the area is unchanged and the price changed by at most a factor of
    ``max_price_ratio``. Least squares needs only the count and mean log price ratio per pair of years,
    so resales are pre-aggregated and the solver's input stays small regardless of data volume.
    """
    valid_resales = resales.where(
        "same_area AND year(datemut) != year(previous_date)"
        f" AND price <= {max_price_ratio} * previous_price AND previous_price <= {max_price_ratio} * price"
    )
    spans = valid_resales.groupBy(
        "coddep", *aliased_exprs(bought="year(previous_date)", sold="year(datemut)")
    ).agg(*aliased_exprs(n_pairs="count(*)", growth="avg(ln(price_ratio))"))
    return spans.groupBy("coddep").applyInPandas(
        _fit_department,
        "coddep string, anneemut int, price_index double, n_pairs bigint",
    )


def _fit_department(spans: pd.DataFrame) -> pd.DataFrame:
    """Fit the index for years connected to the base year by resales; it is undefined for other years."""
    year_pairs = spans[["bought", "sold"]].to_numpy()
    years = np.array([year_pairs.min()])
    while len(
        reachable_years := np.unique(year_pairs[np.isin(year_pairs, years).any(axis=1)])
    ) > len(years):
        years = reachable_years
    design_matrix = (year_pairs[:, 1:] == years).astype(float) - (
        year_pairs[:, :1] == years
    )
    n_pairs = spans["n_pairs"].to_numpy()
    weights = np.sqrt(n_pairs)
    log_index, *_ = np.linalg.lstsq(
        design_matrix[:, 1:] * weights[:, None], spans["growth"] * weights
    )
    return pd.DataFrame(
        {
            "coddep": spans["coddep"].iloc[0],
            "anneemut": years,
            "price_index": 100 * np.exp([0, *log_index]),
            "n_pairs": n_pairs @ (design_matrix != 0),
        }
    )
