"""Package entry point: fit k-means on record lines and export a clustered sample.

    python -m quarry INPUT OUTPUT [--k 100] [--fraction 0.05] [--seed 42]

INPUT is a folder (or file) of headerless comma-separated record lines; OUTPUT receives
``lines/`` (text ``cluster,f1,...,fd``) and ``rows/`` (Parquet).
"""

from __future__ import annotations

import argparse

from quarry.plans.connections import export_cluster_sample
from quarry.session import build_session
from quarry.sources.text import read_lines


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    ap.add_argument("input")
    ap.add_argument("output")
    ap.add_argument("--k", type=int, default=100)
    ap.add_argument("--fraction", type=float, default=0.05)
    ap.add_argument("--seed", type=int, default=42)
    args = ap.parse_args(argv)
    spark = build_session("quarry-cluster-export")
    # by default Spark cuts files by the number of cores; the sample must not depend on it
    spark.conf.set("spark.sql.files.minPartitionNum", "64")
    lines = read_lines(spark, args.input)
    out = export_cluster_sample(spark, lines, args.output, args.k, args.fraction, args.seed)
    print(f"wrote {out.count()} sampled rows to {args.output}")


if __name__ == "__main__":
    main()
