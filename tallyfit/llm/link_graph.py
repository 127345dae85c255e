"""Trust and distrust propagation over the host link graph using personalised PageRank.

Trust propagates forward from trusted seeds, since good sites rarely link to bad ones. Distrust propagates backward
from blocked seeds: a host is penalized for linking to a bad site, but not for inbound links from one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tallyfit.frames import union_all
from tallyfit.llm.groups import salted_group_join
from tallyfit.llm.workspace import workspace

DAMPING = 0.85
TOLERANCE = 1e-3


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for each ``host`` reachable from the seeds.

    ``edges`` has ``source`` and ``target`` host columns, and ``seeds`` has ``host`` and a boolean ``trusted``.
    Duplicates count once; null hosts and self-loops are ignored.

    Each seed starts with a mass of 1. Each iteration multiplies the mass a host last received by ``damping`` and
    splits it evenly among its neighbours. The totals are the personalised PageRank vectors, scaled so that thresholds
    are independent of the number of seeds. Both directions run in the same loop, which stops once no host receives
    at least ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie from 0 to below 1, and the tolerance above 0"
        )
    edges = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    directions = array(
        struct(
            lit(True).alias("trusted"),
            col("source").alias("host"),
            col("target").alias("neighbour"),
        ),
        struct(
            lit(False).alias("trusted"),
            col("target").alias("host"),
            col("source").alias("neighbour"),
        ),
    )
    key_cols = ["trusted", "host"]

    with workspace(edges.sparkSession, "link-graph") as work:
        directed_edges = work.stage(edges.select(inline(directions)))
        degrees = work.stage(
            directed_edges.groupBy(*key_cols).agg(count("*").alias("degree"))
        )
        deltas = [
            work.stage(
                seeds.select(*key_cols).dropna().distinct().withColumn("mass", lit(1.0))
            )
        ]
        while not deltas[-1].filter(col("mass") >= tolerance).isEmpty():
            frontier = work.stage(deltas[-1].join(degrees, key_cols))
            messages = salted_group_join(
                directed_edges, frontier, key_cols, "degree", "neighbour"
            )
            incoming_mass = F.sum(damping * col("mass") / col("degree")).alias("mass")
            deltas.append(
                work.stage(
                    messages.groupBy("trusted", col("neighbour").alias("host")).agg(
                        incoming_mass
                    )
                )
            )

        trust = F.sum(when(col("trusted"), col("mass")).otherwise(0.0)).alias("trust")
        distrust = F.sum(when(col("trusted"), 0.0).otherwise(col("mass"))).alias(
            "distrust"
        )
        return work.keep(union_all(deltas).groupBy("host").agg(trust, distrust))
