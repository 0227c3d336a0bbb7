"""Connected components of a link table, and keeping one document of each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.texts import free_name
from airshed.session import job_folder

#: Links that one task contracts in memory.
LINKS_PER_TASK = 1_000_000


def _stored(spark: SparkSession, df: DataFrame, folder: str, step: int) -> DataFrame:
    """Write a step's links to shared storage and read them back: short lineage, safe restarts."""
    path = f"{folder}/{step}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _stars(spark: SparkSession, links: DataFrame, folder: str, step: int) -> DataFrame:
    """Link each node's neighbours (``b``) to the smallest node it knows (``a`` included)."""
    least = _stored(spark, links.groupBy("a").agg(F.min("b").alias("least"))
                    .select("a", F.least("a", "least").alias("least")), folder, step)
    return links.join(least, "a")


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the links of one task into stars: each node linked to the smallest it reaches here."""
    tables = [b for b in batches if b.num_rows]
    if not tables:
        return
    ends = [np.concatenate([t.column(i).to_numpy() for t in tables]) for i in (0, 1)]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = at[:len(ends[0])], at[len(ends[0]):]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])],
                                     names=["a", "b"])


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link up at most, and none that others link to has any."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .filter("up + down > 1").isEmpty())


def component_labels(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the long node columns ``a`` and ``b``; loops and repeats do no
    harm.  Returns ``node`` and ``component`` for every node that has a link to
    another one.  Each task first contracts a bounded share of the links.  What
    still hangs together across tasks turns into stars around ever smaller
    nodes, by joins and groupings, until only stars are left; no component is
    ever gathered in one place.
    """
    folder = job_folder(spark, "components")
    links = _stored(spark, links.filter("a != b"), folder, 0)
    tasks = links.count() // LINKS_PER_TASK + 1
    links = _stored(spark, links.repartition(tasks).mapInArrow(_contract, "a long, b long")
                    .distinct(), folder, 1)
    step = 2
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of a node move to the smallest node around it ...
        large = _stored(spark, _stars(spark, both, folder, step).filter("b > a")
                        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(),
                        folder, step + 1)
        # ... then the smaller neighbours do, and the node itself.
        stars = _stars(spark, large, folder, step + 2)
        links = _stored(spark, stars.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                        .filter("a > b").distinct(), folder, step + 3)
        step += 4
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def keep_listed(docs: DataFrame, keys: dict[str, F.Column], kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose keys ``kept`` lists, one row for each listed key.

    ``keys`` maps the key columns of ``kept`` to expressions over ``docs``;
    null keys match.  ``kept`` has each key once, with ``copies``, the number
    of rows that share it.  Only rows whose key is shared are compared with
    each other, so the others pass without a further shuffle.
    """
    names = {k: free_name(docs, f"kept_{k}") for k in [*keys, "copies"]}
    marked = docs.withColumns({names[k]: c for k, c in keys.items()})
    listed = kept.select(*[F.col(k).alias(f"{names[k]}_") for k in names])
    same = [F.col(names[k]).eqNullSafe(F.col(f"{names[k]}_")) for k in keys]
    found = marked.join(listed, same)
    copies = F.col(f"{names['copies']}_")
    single = found.filter(copies == 1)
    shared = found.filter(copies > 1).dropDuplicates([names[k] for k in keys])
    return single.unionByName(shared).select(*[F.col(f"`{c}`") for c in docs.columns])
