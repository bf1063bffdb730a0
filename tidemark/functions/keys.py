"""Storage naming: where the publisher stores each asset of a dataset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def object_name(dataset_name: Column, asset_name: Column) -> Column:
    """Object file name of an asset.

    The asset takes the dataset's name when it has none of its own (an empty
    string is a name). ``.csv`` is appended; if the result contains ``/``,
    everything up to and including the first ``/`` is cut; spaces (U+0020
    only) become ``_`` and the name is lower-cased.
    """
    name = F.concat(F.coalesce(asset_name, dataset_name), F.lit(".csv"))
    # substr from one past the first '/', or from 1 when there is none.
    cut = name.substr(F.instr(name, "/") + 1, F.length(name))
    return F.lower(F.replace(cut, F.lit(" "), F.lit("_")))


def object_key(dataset_name: Column, object_name_col: Column) -> Column:
    """``<dataset_name>/dataset/<object_name>``, the dataset name left as given."""
    return F.concat(dataset_name, F.lit("/dataset/"), object_name_col)


def with_object_key(df, dataset_col: str = "dataset_name", asset_col: str = "asset_name"):
    """Add ``object_name`` and ``object_key`` columns."""
    name = object_name(F.col(dataset_col), F.col(asset_col))
    return df.withColumn("object_name", name).withColumn(
        "object_key", object_key(F.col(dataset_col), F.col("object_name")))
