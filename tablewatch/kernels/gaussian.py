"""Small dense linear algebra for modelling metrics as linear time trends with correlated Gaussian residuals.

The *variables* are time followed by the metrics. A model is one flat array: the variable means, the metric
slopes, and the precision matrix of the residuals in row-major order.
"""

import numpy as np
import pyarrow as pa

# No trend is fitted to observations that span less than about an hour (expressed as a variance of time in days).
_MIN_TIME_VARIANCE = 1e-4


def fit_models(groups: pa.Array, noise_floor: list[float]) -> pa.Array:
    """Fit one model per table from moments aggregated by Spark.

    A table has one group of moments per null pattern: a non-null indicator for each variable, then the upper triangle
    of the summed products of (1, variables) with nulls as 0. ``noise_floor`` is the minimum standard deviation of each
    metric, which keeps the covariance matrix invertible when a table's metrics are constant.
    """
    means, covariances = _pairwise_moments(groups, len(noise_floor) + 1)
    time_variance = covariances[:, :1, 0]
    time_cov = covariances[:, 1:, 0]
    slopes = np.divide(
        time_cov,
        time_variance,
        out=np.zeros_like(time_cov),
        where=time_variance > _MIN_TIME_VARIANCE,
    )
    scale = np.outer(noise_floor, noise_floor)
    eigvals, eigvecs = np.linalg.eigh(
        (covariances[:, 1:, 1:] - slopes[:, :, None] * time_cov[:, None, :]) / scale
    )
    # Pairwise covariances estimated from different rows can produce negative eigenvalues.
    precisions = (
        (eigvecs / (1 + np.abs(eigvals))[:, None, :]) @ eigvecs.swapaxes(1, 2) / scale
    )
    models = np.hstack([means, slopes, precisions.reshape(len(groups), -1)])
    return pa.FixedSizeListArray.from_arrays(models.ravel(), models.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _pairwise_moments(groups: pa.Array, num_vars: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute each table's means and its pairwise covariances over the rows where both variables are non-null."""
    moments = _to_matrix(groups.flatten())
    table_offsets = np.cumsum([0, *groups.value_lengths().to_numpy()])[:-1]
    rows, columns = np.triu_indices(num_vars + 1)
    products = np.zeros((len(moments), num_vars + 1, num_vars + 1))
    products[:, rows, columns] = products[:, columns, rows] = moments[:, num_vars:]
    both_present = moments[:, :num_vars, None] * moments[:, None, :num_vars]
    counts = np.add.reduceat(both_present * products[:, :1, :1], table_offsets).clip(
        min=1
    )
    means = np.add.reduceat(both_present * products[:, 1:, :1], table_offsets) / counts
    covariances = np.add.reduceat(
        products[:, 1:, 1:], table_offsets
    ) / counts - means * means.swapaxes(1, 2)
    return means.diagonal(axis1=1, axis2=2), covariances


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix, mapping nulls to NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
