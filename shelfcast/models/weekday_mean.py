"""A weekday-mean forecast that also serves as an example of a custom model."""

import numpy as np
import pandas as pd


def weekday_mean(
    history: pd.Series, future: pd.DatetimeIndex, weeks: int = 4
) -> np.ndarray:
    """Predict each day as the mean of the latest ``weeks`` rows on its weekday, or of all rows if there are none."""
    sales = history.to_numpy(dtype=float)
    weekdays = history.index.dayofweek.to_numpy()
    recent_sales = [sales[weekdays == day][-weeks:] for day in range(7)]
    means = np.array([(rows if len(rows) else sales).mean() for rows in recent_sales])
    return means[future.dayofweek.to_numpy()]
