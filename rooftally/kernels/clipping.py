"""Iterative sigma clipping of outliers, computed from summary statistics of value bands."""

import numpy as np


def clip_bands(
    bands: np.ndarray, num_stddevs: float
) -> tuple[list[tuple[float, float]], float | None]:
    """Sigma-clip one group until it converges or the band statistics no longer determine the result exactly.

    Each row of ``bands`` holds a band's count, mean, sum of squared deviations, minimum and maximum.
    Returns the clipping bounds applied, as ``(centre, radius)`` pairs, and the mean of the remaining values.
    The mean is ``None`` if the last bound split a band, in which case the statistics must be recomputed to continue.
    """
    bounds = []
    while True:
        count, mean, sum_sq_dev, band_min, band_max = bands.T
        if band_min.min() == band_max.max():
            return bounds, float(band_min[0])
        centre = count @ mean / count.sum()
        radius = num_stddevs * np.sqrt(
            (sum_sq_dev.sum() + count @ (mean - centre) ** 2) / (count.sum() - 1)
        )
        has_outliers = (centre - band_min > radius) | (band_max - centre > radius)
        if not has_outliers.any():
            return bounds, float(centre)
        bounds.append((float(centre), float(radius)))
        all_outliers = (centre - band_max > radius) | (band_min - centre > radius)
        if (has_outliers != all_outliers).any():
            return bounds, None
        bands = bands[~all_outliers]
