"""Propagate values to each node from all nodes it can reach, over paths of any length.

Passing values one edge at a time takes as many iterations as the longest chain has nodes. This
module adds pointer jumping: a link into a node with a single outgoing link is redirected past that
node, so chains halve on every iteration, and links into finished nodes are dropped. The link count
never grows, and on the chain-like graphs that locks produce the work shrinks geometrically.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint_with_metrics,
    union_all,
)
from lockweave.plans.joins import get_hot_key_threshold, splittable_join, tiled_join
from lockweave.plans.sieves import KeyFilter, can_broadcast_digests

# Longer than any real path. Lengths are capped here because links around a cycle keep doubling.
INFINITE_DISTANCE = 2**61
# Dead ends are pruned until a pass retains more than this fraction of the links.
_DEAD_END_STOP_RATIO = 0.75


class PropagationLimitExceededError(RuntimeError):
    """Raised when a propagation state exceeds its row limit."""


@dataclass(frozen=True)
class PropagationRule:
    """Defines how values are propagated and merged.

    ``merge`` aggregates the incoming values of a node; it must be idempotent.
    ``carry`` returns a value after it traverses a weighted link, or null to stop propagating it.
    ``chain`` combines the weights of two consecutive links, and ``best`` aggregates parallel links.
    ``on_loop`` is the value, if any, assigned to a node that is found to reach itself.
    ``identity`` extracts the part of a value that is compared to detect changes.
    """

    merge: Callable[[Column], Column] = F.min
    carry: Callable[[Column, Column], Column] = lambda value, weight: value
    chain: Callable[[Column, Column], Column] = lambda first, second: first
    best: Callable[[Column], Column] = F.min
    on_loop: int | None = None
    identity: Callable[[Column], Column] = lambda value: value


def add_lengths(first: Column, second: Column) -> Column:
    """Return the sum of two lengths, capped at :data:`INFINITE_DISTANCE`."""
    return F.least(first + second, F.lit(INFINITE_DISTANCE))


SHORTEST_DISTANCE = PropagationRule(carry=add_lengths, chain=add_lengths)


def propagate(
    links: DataFrame,
    seeds: DataFrame,
    rule: PropagationRule,
    by: Sequence[str] = (),
    topics: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """For each node, merge the values of all seeds that it can reach, including its own.

    ``links`` are ``(*by, src, dst, weight)``; ``seeds`` and the result are
    ``(*by, node, *topics, value)``. Values are merged separately for each topic, which can multiply
    the row count; :class:`PropagationLimitExceededError` is raised if a state exceeds ``max_rows``.
    """
    updates = []
    for state in iter_relaxation_states(links, seeds, rule, by, topics):
        updates.append(state.frame.filter("fresh"))
        if not (state.metrics["fresh"] and state.metrics["links"]):
            break
        if max_rows is not None and state.rows > max_rows:
            raise PropagationLimitExceededError(
                f"{state.rows} rows exceed the budget of {max_rows}"
            )
    merged_value = rule.merge(F.col("value")).alias("value")
    return union_all(updates).groupBy(*by, "node", *topics).agg(merged_value)


def get_unsettled_subgraph(
    links: DataFrame, seeds: MeasuredFrame, settled_condition: str
) -> tuple[DataFrame, DataFrame]:
    """Return the links that may still change a value, and the seeds that they lead to.

    The value of a seed that satisfies ``settled_condition`` cannot improve, so its outgoing links
    are dropped. Links into dead ends are also irrelevant and are filtered without shuffling them.
    """
    spark = links.sparkSession
    settled_nodes = seeds.frame.filter(settled_condition).selectExpr("node AS src")
    if seeds.fits_broadcast():
        unsettled_links = splittable_join(
            links, settled_nodes, ["src"], "anti", right_fits=True
        )
    else:
        settled_filter = KeyFilter(settled_nodes, ["src"], seeds.rows)
        false_positives = splittable_join(
            settled_filter.keep(links), settled_nodes, ["src"], "anti"
        )
        unsettled_links = settled_filter.reject(links).unionByName(false_positives)
    remaining = checkpoint_with_metrics(
        unsettled_links, columnar=not can_broadcast_digests(spark, seeds.rows)
    )
    if remaining.fits_broadcast() and seeds.fits_broadcast():
        return remaining.frame, seeds.frame
    reachable_seeds = checkpoint_with_metrics(
        KeyFilter(remaining.frame, ["dst"], remaining.rows).keep(seeds.frame, ["node"])
    )
    while remaining.rows and not remaining.fits_broadcast():
        valid_destinations = remaining.frame.selectExpr("src AS dst").union(
            reachable_seeds.frame.select("node")
        )
        active_links = KeyFilter(
            valid_destinations, ["dst"], remaining.rows + reachable_seeds.rows
        ).keep(remaining.frame)
        remaining, previous_count = (
            checkpoint_with_metrics(
                active_links, columnar=not can_broadcast_digests(spark, remaining.rows)
            ),
            remaining.rows,
        )
        if remaining.rows > _DEAD_END_STOP_RATIO * previous_count:
            break
    return remaining.frame, reachable_seeds.frame


def iter_relaxation_states(
    links: DataFrame,
    seeds: DataFrame,
    rule: PropagationRule,
    by: Sequence[str] = (),
    topics: Sequence[str] = (),
) -> Iterator[MeasuredFrame]:
    """Yield successive propagation states indefinitely.

    A state holds links from ``node`` to ``via`` and, where ``via`` is null, the values of nodes
    still referenced by a link. Values that changed in the latest iteration are flagged ``fresh``.
    """
    value = F.col("value")
    weight = F.col("weight")
    next_hop = F.col("onward")
    is_self_message = F.col("node") == F.col("via")
    incoming_value = (
        F.when(is_self_message, value)
        .when(next_hop.isNull(), rule.carry(value, weight))
        .when(next_hop == F.col("node"), F.lit(rule.on_loop))
    )
    chained_weight = F.when(F.col("onward_weight").isNull(), weight).otherwise(
        rule.chain(weight, F.col("onward_weight"))
    )
    update_columns = [
        F.expr("nullif(onward, node) AS via"),
        chained_weight.alias("weight"),
        incoming_value.alias("value"),
        F.when(is_self_message, value).alias("known"),
    ]
    aggregates = [
        rule.best(weight).alias("weight"),
        F.when(F.col("via").isNull(), rule.merge(value)).alias("value"),
        F.max("known").alias("known"),
    ]
    progress_metrics = {"fresh": F.count_if("fresh"), "links": F.count("via")}

    state_df = union_all(
        [
            links.filter("src <> dst").selectExpr(
                *by, "src AS node", "dst AS via", "weight"
            ),
            seeds.selectExpr(*by, "node", *topics, "value", "true AS fresh"),
        ]
    )
    use_columnar = False
    while True:
        state = checkpoint_with_metrics(
            state_df, columnar=use_columnar, **progress_metrics
        )
        use_columnar = not can_broadcast_digests(state_df.sparkSession, state.rows)
        yield state
        state_df = (
            _exchange_messages(state, by, topics)
            .select(*by, "node", *topics, *update_columns)
            .filter("via IS NOT NULL OR value IS NOT NULL")
            .groupBy(*by, "node", "via", *topics)
            .agg(*aggregates)
            .withColumn(
                "fresh", ~rule.identity(value).eqNullSafe(rule.identity(F.col("known")))
            )
            .drop("known")
        )


def _exchange_messages(
    state: MeasuredFrame, by: Sequence[str], topics: Sequence[str]
) -> DataFrame:
    """Join each link to its destination's messages: its values and its next hop (``onward``).

    A node with one outgoing link sends that link, a node with several sends itself, and a node with
    none sends no next hop. Messages with no recipient are not shuffled. Nodes that will still be
    referenced by a link retain their values as rows with ``via = node`` that bypass the join.
    """
    links = state.frame.filter("via IS NOT NULL").select(*by, "node", "via", "weight")
    node_keys = [*by, "node"]
    join_keys = [*by, "via"]
    link_count = state.metrics["links"]
    destination_filter = KeyFilter(links, join_keys, link_count)
    successor_links = destination_filter.keep(links, node_keys)
    next_hops = successor_links.groupBy(*node_keys).agg(
        F.expr("if(count(1) = 1, min(via), node) AS onward"),
        F.expr("if(count(1) = 1, min(weight), NULL) AS onward_weight"),
    )
    values = state.frame.filter("via IS NULL").select(*by, "node", *topics, "value")
    messages = union_all(
        [destination_filter.keep(values, node_keys), next_hops]
    ).withColumnRenamed("node", "via")
    if topics and state.rows > get_hot_key_threshold(links.sparkSession):
        # With topics, a hub has many values and many incoming links, so both sides are skewed.
        joined = tiled_join(links, messages, join_keys, rows=state.rows)
    else:
        joined = splittable_join(
            links, messages, join_keys, right_fits=state.fits_broadcast()
        )
    referenced_filter = KeyFilter(
        links.select(*node_keys).union(successor_links.select(*join_keys)),
        node_keys,
        2 * link_count,
    )
    return union_all(
        [joined, referenced_filter.keep(values).withColumn("via", F.col("node"))]
    )
