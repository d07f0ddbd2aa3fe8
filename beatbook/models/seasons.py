"""Monthly seasonality per district, estimated separately from its yearly level."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    greatest,
    last_day,
    least,
    month,
    trunc,
    year,
)

from beatbook.functions.dates import parse_date_strict
from beatbook.operators.relational import scalar, parse_and_drop_invalid
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import checkpoint

register_pickle_by_value(__name__)

_MAX_STEPS = 1_000


def seasonal_factors(reports: DataFrame, districts: DataFrame) -> DataFrame:
    """Fit a factor per listed district and calendar month; each district's factors average 1.

    A month's count is modelled as days * yearly level * seasonal factor. The fit reproduces the
    marginal totals by year and by calendar month. Only days within the observed date range count,
    so partial months don't bias the factors downwards. Months without reports are ignored.
    """
    monthly_counts = checkpoint(
        parse_and_drop_invalid(reports, date=parse_date_strict())
        .groupBy("district", trunc("date", "month").alias("start"))
        .agg(
            count("*").alias("incidents"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
        .join(districts, "district", "left_semi")
    )
    start_date = greatest("start", scalar(monthly_counts, F.min("first")))
    end_date = least(last_day("start"), scalar(monthly_counts, F.max("last")))
    cells = monthly_counts.select(
        "district",
        year("start").alias("year_num"),
        month("start").alias("month_num"),
        "incidents",
        (datediff(end_date, start_date) + 1).alias("days"),
    )
    # Each district has at most one row per month, so the date range bounds the group size.
    schema = "district string, month_num int, incidents bigint, factor double"
    return cells.groupBy("district").applyInPandas(_fit_district, schema)


def _fit_district(cells: pd.DataFrame) -> pd.DataFrame:
    table = cells.pivot(
        index="year_num", columns="month_num", values=["incidents", "days"]
    )
    counts, days = (
        table[name].fillna(0).to_numpy(float) for name in ("incidents", "days")
    )
    totals = cells.groupby(["district", "month_num"], as_index=False)["incidents"].sum()
    return totals.assign(factor=fit_factors(counts, days))


def fit_factors(counts: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Fit Poisson maximum-likelihood factors for the columns of a year-by-month table.

    Iterative proportional fitting always improves the fit but converges slowly when years share few
    months, so each iteration is followed by a damped Newton step of bounded length.
    """
    year_totals = counts.sum(axis=1, keepdims=True)
    month_totals = counts.sum(axis=0)

    def predict_counts(factors: np.ndarray) -> np.ndarray:
        weights = days * factors
        return weights * year_totals / weights.sum(axis=1, keepdims=True)

    factors = np.ones(counts.shape[1])
    for _ in range(_MAX_STEPS):
        factors *= month_totals / predict_counts(factors).sum(axis=0)
        fitted = predict_counts(factors)
        # Use relative residuals so rounding in a large month can't mask the error in a small one.
        residuals = 1 - fitted.sum(axis=0) / month_totals
        if (max_residual := np.abs(residuals).max()) <= 1e-11:
            return factors / factors.mean()
        cross_terms = fitted.T @ (fitted / year_totals)
        np.fill_diagonal(cross_terms, 0)
        scaled_hessian = (
            np.diag(cross_terms.sum(axis=1)) - cross_terms
        ) / month_totals[:, None]
        step = np.linalg.solve(
            scaled_hessian + max_residual * np.eye(len(factors)), residuals
        )
        factors *= np.exp(step / max(1.0, np.ptp(step)))
    raise ArithmeticError("the seasonal factors did not converge")
