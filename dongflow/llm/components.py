"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``component``.

    ``links`` has two long columns, ``a`` and ``b``, in any direction and with any
    repetition; links with a null end are left out, and so are nodes without links.

    Each round points every node at its smallest neighbour, follows that pointer
    once more, and draws the links anew between the nodes pointed at. The nodes
    that still have links at least halve, so rounds grow with the logarithm of the
    graph. A node with very many links costs one row per task, as minima are taken
    before the shuffle.
    """
    links = checkpoint(
        links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    steps: list[DataFrame] = []
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        first = checkpoint(ends.groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("low")).select("node", F.least("node", "low").alias("to")))
        step = checkpoint(_follow(first, first))
        steps.append(step)
        a, b = step.toDF("a", "a_to"), step.toDF("b", "b_to")
        links = checkpoint(
            links.join(a, "a").join(b, "b").where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct()
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        found = checkpoint(_follow(found, step))
    return found.select("node", F.col("to").alias("component"))


def _follow(pointers: DataFrame, onward: DataFrame) -> DataFrame:
    """``pointers`` moved one step on where ``onward`` knows a step from their target."""
    onward = onward.toDF("to", "next")
    return pointers.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
