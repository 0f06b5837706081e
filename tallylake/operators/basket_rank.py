"""PageRank over the item co-occurrence graph, shuffling packed arrays instead of rows.

Items and baskets are each hash-partitioned into blocks of bounded size. The entries between an item block and a basket
block are grouped into channels: one per item, regardless of how many of the block's baskets contain it, and one per
basket too large for a single task, regardless of how many of the block's items it contains. Both blocks sort their
channels in the same order, so a message between them is an array of values without keys. Each task processes at most
one block and its messages.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallylake.operators.frames import create_empty_df
from tallylake.operators.skew import hot_key_rows
from tallylake.storage import RollingCheckpoint, materialize

ENTRIES_PER_BLOCK = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 4
_MESSAGE_COLUMNS = {"block": "int", "sender": "int", "amounts": "array<double>"}
# Reserved sender ID for the message that carries an item block's own scores, unchanged, to the next iteration.
_SELF_SENDER_ID = -1
# Node index of each link, link offset of each channel, peer block IDs and channel offset of each peer.
_LAYOUT_SCHEMA = "block int, nodes array<int>, channel_starts array<int>, peers array<int>, peer_starts array<int>"
_ITEM_LAYOUT_SCHEMA = f"{_LAYOUT_SCHEMA}, items array<bigint>, baskets array<double>, partners array<double>"


def basket_pagerank(entries: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` from distinct (``basket``, ``item``, ``size``) entries.

    Every basket ``size`` must be greater than 1. Each item sends its score, divided by its weighted degree, to its
    baskets and receives each basket's total minus its own contribution.
    """
    spark = entries.sparkSession
    entry_count = entries.count()
    if entry_count == 0:
        return entries.select("item", F.lit(None).cast("double").alias("score"))
    num_blocks = max(
        spark.sparkContext.defaultParallelism, ceil(entry_count / ENTRIES_PER_BLOCK)
    )
    item_layouts, basket_layouts = _build_layouts(entries, num_blocks)
    item_count = item_layouts.agg(F.sum(F.size("items"))).first()[0]
    basket_totals = create_empty_df(spark, _MESSAGE_COLUMNS)

    def process_messages(
        messages: DataFrame,
        layouts: DataFrame,
        func: Callable,
        schema: str | None = None,
    ) -> DataFrame:
        cogrouped = _group_by_block(layouts, num_blocks).cogroup(
            _group_by_block(messages, num_blocks)
        )
        return cogrouped.applyInArrow(func, schema or messages.schema)

    def send_contributions(layout: pa.Table, messages: pa.Table) -> pa.Table:
        scores = _compute_scores(layout, messages, item_count, damping)
        contributions = _build_outgoing_messages(
            layout, scores / _get_array(layout, "partners")
        )
        return pa.concat_tables(
            [
                contributions,
                _build_message_table(
                    layout["block"].to_numpy(), _SELF_SENDER_ID, [scores]
                ),
            ]
        )

    def build_score_table(layout: pa.Table, messages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "item": _get_array(layout, "items"),
                "score": _compute_scores(layout, messages, item_count, damping),
            }
        )

    checkpoint = RollingCheckpoint(spark, "pagerank")
    for iteration in range(1, iterations + 1):
        basket_totals = process_messages(
            process_messages(basket_totals, item_layouts, send_contributions),
            basket_layouts,
            _aggregate_basket_scores,
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            basket_totals = checkpoint.save(basket_totals)
    scores = process_messages(
        basket_totals, item_layouts, build_score_table, "item bigint, score double"
    )
    return scores.withColumn(
        "item", F.col("item").cast(entries.schema["item"].dataType)
    )


def _build_layouts(entries: DataFrame, num_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Build and materialize the item and basket layouts, each with one row per block."""

    def get_block_id(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), num_blocks).cast("int")

    def build_link_columns(node_col: str, peer_col: str) -> list[Column]:
        is_oversized = F.col("size") > hot_key_rows(entries.sparkSession)
        channel = F.when(is_oversized, F.col("basket")).otherwise(F.col("item"))
        block_cols = [
            get_block_id(node_col).alias("block"),
            get_block_id(peer_col).alias("peer"),
        ]
        return [
            *block_cols,
            is_oversized.alias("huge"),
            channel.alias("channel"),
            F.col(node_col).cast("bigint").alias("node"),
        ]

    weights = [
        F.count("*").alias("baskets"),
        F.sum(F.col("size") - 1).alias("partners"),
    ]
    item_links = entries.groupBy(*build_link_columns("item", "basket")).agg(*weights)
    basket_links = entries.select(*build_link_columns("basket", "item"))
    basket_links = basket_links.filter(~F.col("huge")).union(
        basket_links.filter("huge").distinct()
    )
    return (
        materialize(
            _group_by_block(item_links, num_blocks).applyInArrow(
                _build_item_layout, _ITEM_LAYOUT_SCHEMA
            ),
            "item_blocks",
        ),
        materialize(
            _group_by_block(basket_links, num_blocks).applyInArrow(
                _build_block_layout, _LAYOUT_SCHEMA
            ),
            "basket_blocks",
        ),
    )


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    return df.repartitionById(num_blocks, "block").groupBy("block")


def _build_block_layout(links: pa.Table) -> pa.Table:
    links = links.sort_by(
        [(name, "ascending") for name in ("peer", "huge", "channel", "node")]
    )
    keys = [links[name].to_numpy() for name in ("peer", "huge", "channel")]
    channel_starts = np.flatnonzero(
        np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    )
    peers, peer_starts = np.unique(keys[0][channel_starts], return_index=True)
    _, node_indices = np.unique(links["node"].to_numpy(), return_inverse=True)
    arrays = {
        "nodes": node_indices,
        "channel_starts": channel_starts,
        "peers": peers,
        "peer_starts": peer_starts,
    }
    return pa.table(
        {
            "block": links["block"][:1],
            **{name: [array.astype(np.int32)] for name, array in arrays.items()},
        }
    )


def _build_item_layout(links: pa.Table) -> pa.Table:
    items, node_indices = np.unique(links["node"].to_numpy(), return_inverse=True)
    layout = _build_block_layout(links).append_column("items", pa.array([items]))
    for name in ("baskets", "partners"):
        layout = layout.append_column(
            name, pa.array([np.bincount(node_indices, links[name].to_numpy())])
        )
    return layout


def _compute_scores(
    layout: pa.Table, messages: pa.Table, item_count: int, damping: float
) -> np.ndarray:
    """Compute a block's item scores from incoming basket totals, or uniform initial scores if there are no messages."""
    if not messages.num_rows:
        return np.full(len(_get_array(layout, "items")), 1 / item_count)
    previous_scores = _get_array(_filter_self_messages(messages), "amounts")
    self_contributions = (
        previous_scores / _get_array(layout, "partners") * _get_array(layout, "baskets")
    )
    return (1 - damping) / item_count + damping * (
        _sum_incoming_messages(layout, messages) - self_contributions
    )


def _aggregate_basket_scores(layout: pa.Table, messages: pa.Table) -> pa.Table:
    """Sum the contributions to each basket in a block and send the totals back to the item blocks."""
    replies = (
        [_build_outgoing_messages(layout, _sum_incoming_messages(layout, messages))]
        if layout.num_rows
        else []
    )
    return pa.concat_tables(
        [*replies, _filter_self_messages(messages)], promote_options="default"
    )


def _sum_incoming_messages(layout: pa.Table, messages: pa.Table) -> np.ndarray:
    """Sum the incoming channel values for each node."""
    peer_messages = messages.filter(
        messages["sender"].to_numpy() != _SELF_SENDER_ID
    ).sort_by("sender")
    amounts = peer_messages["amounts"].combine_chunks().flatten().to_numpy()
    node_indices = _get_array(layout, "nodes")
    return np.bincount(
        node_indices,
        np.repeat(
            amounts,
            np.diff(_get_array(layout, "channel_starts"), append=len(node_indices)),
        ),
    )


def _build_outgoing_messages(layout: pa.Table, node_values: np.ndarray) -> pa.Table:
    """Build one message per peer block, containing the sum of the node values in each channel."""
    channel_sums = np.add.reduceat(
        node_values[_get_array(layout, "nodes")], _get_array(layout, "channel_starts")
    )
    payloads = np.split(channel_sums, _get_array(layout, "peer_starts")[1:])
    return _build_message_table(
        _get_array(layout, "peers"), layout["block"][0].as_py(), payloads
    )


def _build_message_table(
    receivers: np.ndarray, sender: int, payloads: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "block": receivers,
            "sender": np.full_like(receivers, sender),
            "amounts": payloads,
        }
    )


def _filter_self_messages(messages: pa.Table) -> pa.Table:
    return messages.filter(messages["sender"].to_numpy() == _SELF_SENDER_ID)


def _get_array(table: pa.Table, column: str) -> np.ndarray:
    return table[column][0].values.to_numpy()
