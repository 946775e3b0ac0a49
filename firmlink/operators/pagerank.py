"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.joins import skew_join
from firmlink.operators.rows import union_all
from firmlink.scratch import materialize, snapshot

STEPS_PER_PASS = 5


def pagerank(
    nodes: DataFrame, arcs: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """(node, score) after exactly `iterations` simultaneous updates from a uniform start.

    `nodes` is one column of distinct ids and `arcs` is (src, dst, weight) among them. A node
    without arcs spreads its score over all nodes.

    An update moves score along the arcs and then tops every node up by one common amount. That
    amount is a global sum, which would force a job per update. Since the update is linear, the job
    instead follows one unit per node along the arcs, several steps per pass and on one shuffle of
    the arcs, and weighs the steps by the top-ups at the end.
    """
    everyone = snapshot(
        nodes.toDF("node").withColumns({"flow": F.lit(1.0), "step": F.lit(0)})
    )
    outgoing = arcs.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = materialize(
        skew_join(arcs, outgoing, "src").select(
            F.col("src").alias("node"),
            "dst",
            (F.expr("weight / total") * damping).alias("share"),
        )
    )

    walks = [everyone.rows]
    volumes = [float(everyone.count)]
    for done in range(0, iterations, STEPS_PER_PASS):
        steps = range(done + 1, min(done + STEPS_PER_PASS, iterations) + 1)
        flows = walks[-1].where(F.col("step") == done)
        taken = []
        for step in steps:
            flows = (
                skew_join(shares, flows, "node")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.expr("sum(flow * share) AS flow"))
            )
            taken.append(flows.withColumn("step", F.lit(step)))
        totals = {
            f"step_{step}": F.expr(f"sum(if(step = {step}, flow, 0))") for step in steps
        }
        written = snapshot(union_all(taken), **totals)
        walks.append(written.rows)
        volumes += [written.totals[name] or 0.0 for name in totals]

    weight = F.get(F.lit(_compute_step_weights(volumes)), F.col("step"))
    return (
        union_all(walks)
        .groupBy("node")
        .agg(F.sum(F.col("flow") * weight).alias("score"))
    )


def _compute_step_weights(volumes: list[float]) -> list[float]:
    """How much each step counts, given the total flow that is left after it.

    The weight of step k is the top-up of k updates ago, and each top-up restores a total of 1.
    """
    node_count = max(volumes[0], 1.0)
    weights = [1 / node_count]
    for _ in volumes[1:]:
        moved = sum(weight * volume for weight, volume in zip(weights, volumes[1:]))
        weights.insert(0, (1 - moved) / node_count)
    return weights
