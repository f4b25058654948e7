"""Text-line formats for the text sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_line(key, count) -> Column:
    """``(key,count)``, with a null key printed as ``null``."""
    return F.format_string("(%s,%s)", F.coalesce(_col(key).cast("string"), F.lit("null")),
                           _col(count).cast("string"))


def fixed_width_line(cluster, label, count) -> Column:
    """Cluster, label and count right-aligned to widths 1, 18 and 8; wider values are kept whole."""
    return F.format_string("%1s%18s%8s", _col(cluster).cast("string"),
                           F.coalesce(_col(label), F.lit("null")), _col(count).cast("string"))


def csv_vector_line(cluster, features) -> Column:
    """``cluster,f1,...,fd``; each double prints in a form that reads back as the same double."""
    return F.concat_ws(",", _col(cluster).cast("string"),
                       F.transform(_col(features), lambda x: x.cast("string")))
