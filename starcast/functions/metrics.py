"""Column expressions for prediction errors and evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.values import is_finite

# Range labels for the error report, in bucket order.
BUCKET_LABELS = (">=0 and <1:", ">=1 and <2:", ">=2 and <3:", ">=3 and <4:", ">=4:")
BUCKETS = range(len(BUCKET_LABELS))


def absolute_error(
    rating: Column | str = "rating", prediction: Column | str = "prediction"
) -> Column:
    return F.abs(F.try_subtract(rating, prediction))


def error_bucket(error: Column) -> Column:
    """Return the floor of an absolute error, capped at 4. Null and NaN map to null."""
    max_bucket = BUCKETS[-1]
    return F.when(error < max_bucket, error.cast("int")).when(
        error <= float("inf"), max_bucket
    )


def root_mean_square(error: Column) -> Column:
    """Aggregate function: return the RMSE of the non-null errors, or null if there are none."""
    return F.sqrt(F.avg(error * error))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant.

    Constant columns are detected by comparing min and max. On such columns Spark's ``corr`` either divides by zero
    or reports a spurious correlation, caused by rounding error from merging partial variances.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary & is_finite(correlation), clamp(correlation, F.lit(-1.0), F.lit(1.0))
    )


def blend_scores(model_score: Column, cf_score: Column, cf_weight: float) -> Column:
    """Return the weighted mean of both scores, or the model score if the collaborative filtering score is null."""
    return F.coalesce(cf_weight * cf_score + (1 - cf_weight) * model_score, model_score)
