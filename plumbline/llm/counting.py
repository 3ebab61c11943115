"""Frequency thresholds for selecting a bounded number of rows from a table of corpus counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def find_count_threshold(counts: DataFrame, column: str, limit: int) -> int:
    """Return the lowest threshold such that at most `limit` rows have a count at or above it.

    Only the histogram is collected to the driver. It stays small because counts that sum to n have
    fewer than sqrt(2n) distinct values.
    """
    histogram = counts.groupBy(column).agg(count("*").alias("n_rows")).toArrow()
    histogram = histogram.sort_by([(column, "descending")])
    cutoff_idx = histogram["n_rows"].to_numpy().cumsum().searchsorted(limit, "right")
    return (
        0 if cutoff_idx == len(histogram) else histogram[column][cutoff_idx].as_py() + 1
    )
