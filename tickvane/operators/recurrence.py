"""Computes the recurrence ``sum[t] = decay * sum[t - 1] + term[t]``, which has no Spark window function."""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def segmented_discounted_sums(
    terms: np.ndarray, starts: np.ndarray, decay: float
) -> np.ndarray:
    """Apply the recurrence to an array, resetting wherever ``starts`` is true."""
    # pandas weights every term except the first by 1 - decay, so divide to cancel that factor.
    segments = pd.Series(np.where(starts, terms, terms / (1 - decay))).groupby(
        starts.cumsum()
    )
    return segments.ewm(alpha=1 - decay, adjust=False).mean().to_numpy()


def discounted_sums(position: Column, decays: Mapping[str, float]) -> Column:
    """Return a struct with the recurrence applied to each column named in ``decays``, resetting at position 1.

    ``position`` must be a window's ``row_number``, which makes Spark feed the rows in that window's order.
    Only these columns are sent to Python, one Arrow batch at a time, so memory use is independent of series
    length. The UDF is marked non-deterministic to prevent filters from being pushed down past it.
    """

    @F.pandas_udf(", ".join(f"`{name}` double" for name in decays))
    def discounted_sums_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_position = 0
        last_sums = dict.fromkeys(decays, 0.0)
        for batch in batches:
            positions = np.r_[last_position, batch["_position"]]
            starts = np.r_[True, positions[1:] == 1]
            if not np.all(starts[1:] | (np.diff(positions) == 1)):
                raise RuntimeError("Rows reached the recurrence out of order.")
            sums = {}
            for name, decay in decays.items():
                sums[name] = segmented_discounted_sums(
                    np.r_[last_sums[name], batch[name]], starts, decay
                )
            last_position = positions[-1]
            last_sums = {name: values[-1] for name, values in sums.items()}
            yield pd.DataFrame({name: values[1:] for name, values in sums.items()})

    return discounted_sums_udf.asNondeterministic()(
        F.struct(position.alias("_position"), *decays)
    )
