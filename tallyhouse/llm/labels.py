"""Binary document labels for rule calibration and classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import column


def get_consistent_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return one `id` and `label` per non-null key labelled 0 or 1, dropping keys that have both labels."""
    valid_labels = labels.filter(column(key).isNotNull() & column(label).isin(0, 1))
    value = column(label).cast("int")
    label_ranges = valid_labels.groupBy(column(key).alias("id")).agg(
        F.min(value).alias("label"), F.max(value).alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")
