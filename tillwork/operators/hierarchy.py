"""Roots, depths and subtree totals of a parent-child table that may have orphans or cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import materialize


def roll_up(
    nodes: DataFrame, node_col: str, parent_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Compute each node's `root_id`, `depth` and subtree sums of `measure_cols`.

    A root has a null parent. Root and depth are null for nodes whose ancestors lead to a missing
    parent or a cycle. The subtree of a node in a cycle is the cycle and all its descendants,
    each counted once. Measures must not be null.

    Pointer jumping doubles the ancestor distance and the number of levels summed per iteration.
    This takes O(log depth) iterations with one row per node and avoids the transitive closure.
    """
    state = nodes.select(
        node_col,
        F.col(parent_col).alias("_jump"),
        F.when(F.col(parent_col).isNull(), F.col(node_col)).alias("root_id"),
        F.col(parent_col).isNotNull().cast("int").alias("depth"),
        F.col(node_col).alias("_lowest"),
        *measure_cols,
    )
    prev_num_reached = None
    while True:
        next_state = _pointer_jump(state, node_col, measure_cols).observe(
            metrics := Observation(),
            F.count("_jump").alias("climbing"),
            F.count_if("_reached").alias("reached"),
            F.count_if(F.col("_reached") & F.col("_relabelled")).alias("unsettled"),
        )
        state = materialize(next_state, "hierarchy")
        num_active, num_reached, num_unconverged = map(
            metrics.get.get, ("climbing", "reached", "unsettled")
        )
        # Once the set of jump targets stops changing, it contains exactly the nodes in cycles.
        if not num_active or (num_reached == prev_num_reached and not num_unconverged):
            break
        prev_num_reached = num_reached

    # Sums around a cycle are invalid. Identify each cycle by its minimum node and recompute them.
    cycle_ids = state.select(
        F.col(node_col).alias("_jump"), F.col("_lowest").alias("_loop")
    )
    node_to_cycle = lookup(
        state.select(node_col, "_jump"), cycle_ids, "_jump", how="inner"
    )
    cycle_totals = (
        node_to_cycle.join(nodes, node_col)
        .groupBy("_loop")
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in measure_cols)).alias(
                "_in_loop"
            )
        )
    )
    cycle_id = F.when(F.col("_reached") & F.col("_jump").isNotNull(), F.col("_lowest"))
    return lookup(state.withColumn("_loop", cycle_id), cycle_totals, "_loop").select(
        node_col,
        "root_id",
        F.when(F.col("root_id").isNotNull(), F.col("depth")).alias("depth"),
        *(
            F.coalesce(F.col("_in_loop")[name], name).alias(name)
            for name in measure_cols
        ),
    )


def _pointer_jump(
    state: DataFrame, node_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Extend ancestor pointers and subtree sums from n levels to 2n."""
    ancestors = state.select(
        F.col(node_col).alias("_jump"),
        F.struct("_jump", "root_id", "depth", "_lowest").alias("_above"),
    )
    descendant_sums = state.groupBy(F.col("_jump").alias(node_col)).agg(
        F.struct(*(F.try_sum(name).alias(name) for name in measure_cols)).alias(
            "_below"
        )
    )
    return lookup(
        state.join(descendant_sums, node_col, "left"), ancestors, "_jump"
    ).select(
        node_col,
        F.col("_above._jump"),
        F.coalesce("root_id", "_above.root_id").alias("root_id"),
        F.try_add("depth", F.coalesce("_above.depth", F.lit(0))).alias("depth"),
        F.least("_lowest", "_above._lowest").alias("_lowest"),
        *(
            F.try_add(name, F.coalesce(F.col("_below")[name], F.lit(0))).alias(name)
            for name in measure_cols
        ),
        F.col("_below").isNotNull().alias("_reached"),
        (F.col("_lowest") != F.col("_above._lowest")).alias("_relabelled"),
    )
