"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all if there are fewer; never over twice that in total.

    Rows are chosen by a hash of their key, so the same table always gives the same sample. Null labels are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.coalesce(*[F.when(F.col(label) == value, F.lit(min(1.0, per_label / n))) for value, n in counts.items()], F.lit(0.0))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * per_label * max(len(counts), 1))
