"""Repair conversations' role sequences at minimum cost and render them for training.

A repair can merge a turn into the previous one, relabel its role, or insert empty turns before it. No text is dropped.

Conversations too long for one task are split into parts. For each part, a small transfer matrix holds the minimum
cost between every pair of automaton states. These matrices determine the boundary states, so parts can be repaired
independently at the same total cost as the whole conversation. If there are too many matrices for one task, they
are multiplied in groups and the same procedure is applied recursively to the min-plus products.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.roles import START, TurnRepair, TurnAutomaton, min_plus_product
from kerbside.llm.runtime import (
    BROADCAST_KEY_BYTES,
    prepare_workers,
    store,
    make_text_udf,
)
from kerbside.operators.broadcast import broadcast_if_small

PARTS_PER_BATCH = 256
MATRICES_PER_GROUP = 10_000
CHAT_SCHEMA = """
    conv_id long, part long, text string, messages array<struct<role: string, start: long, end: long>>,
    n_turns long, n_merges long, n_insertions long, n_relabels long, repair_cost double
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, defaulting to ChatML. ``joiner`` separates merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render turns (conv_id, turn, role, text) into each conversation's ``text``, ``messages`` and repair metrics.

    Each conversation produces one row, ``part`` 0, unless it exceeds ``turns_per_part`` turns, in which case its
    parts concatenate to the full text. ``messages`` holds each message's role and the character span of its
    content, for building a loss mask.

    Roles are lowercased and trimmed, and null or unknown roles are always relabelled. Null text is treated as empty.
    Null turn numbers sort last, and ties are broken by the automaton's role order, then by a hash of role and text.
    Duplicate rows are dropped. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role = F.lower(F.trim(F.make_valid_utf8(F.col("role").cast("string"))))
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.array_position(F.lit(automaton.states), role).alias("precedence"),
        F.xxhash64(role, text).alias("digest"),
    )
    turns = turns.select(
        F.col("conv_id").cast("long"),
        sort_key.alias("place"),
        role.alias("role"),
        text.alias("text"),
    )

    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        turn_counts.where(F.col("count") > turns_per_part), BROADCAST_KEY_BYTES
    )
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_convs = _collect_turns(
        turns.join(long_ids, is_long, "anti").withColumn("part", F.lit(0).cast("long"))
    )
    parts = _with_default_states(short_convs)
    if not long_ids.isEmpty():
        long_conv_parts = _collect_turns(
            _assign_part_numbers(turns.join(long_ids, is_long, "semi"), turns_per_part)
        )
        parts = parts.unionByName(
            _with_boundary_states(store(long_conv_parts), automaton)
        )

    prepare_workers(turns.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(CHAT_SCHEMA))
    return parts.mapInArrow(
        partial(_render_parts, automaton=automaton, template=template, schema=schema),
        CHAT_SCHEMA,
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    ordered = F.sort_array(F.collect_set(F.struct("place", "role", "text")))
    return turns.groupBy("conv_id", "part").agg(
        ordered["role"].alias("roles"), ordered["text"].alias("texts")
    )


def _assign_part_numbers(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign parts by numbering turns within range partitions. Only their row counts are shuffled by conversation."""
    partitioned = (
        turns.distinct()
        .repartitionByRange("conv_id", "place")
        .withColumn("range", F.spark_partition_id())
    )
    partitioned = store(partitioned).withColumn("stretch", F.struct("conv_id", "range"))
    offset = F.sum("count").over(
        Window.partitionBy("stretch.conv_id").orderBy("stretch.range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy("stretch").count().select("stretch", offset.alias("before"))
    )
    numbered = partitioned.withColumn(
        "number", F.row_number().over(Window.partitionBy("stretch").orderBy("place"))
    )
    return numbered.join(offsets, "stretch").withColumn(
        "part", F.expr(f"(before + number - 1) DIV {turns_per_part}")
    )


def _with_boundary_states(parts: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    costs_udf = make_text_udf(
        parts.sparkSession, partial(_transfer_costs, automaton), "array<double>"
    )
    part_costs = parts.select("conv_id", "part", costs_udf("roles").alias("costs"))
    return _with_states(parts, "part", _find_min_cost_states(part_costs, automaton))


def _find_min_cost_states(part_costs: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    """Use the ``costs`` matrices to find each part's boundary states on its conversation's minimum-cost path."""
    num_states = len(automaton.states)

    def to_matrices(group: pa.Table) -> np.ndarray:
        return (
            group["costs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_states, num_states)
        )

    def multiply_matrices(group: pa.Table) -> pa.Table:
        costs = min_plus_product(to_matrices(group.sort_by("part")))
        return pa.table(
            {
                "conv_id": group["conv_id"][:1],
                "part": group["group"][:1],
                "costs": [costs.ravel()],
            }
        )

    def find_path(group: pa.Table) -> pa.Table:
        group, start_state, end_state = (
            group.sort_by("part"),
            group["first"][0].as_py(),
            group["last"][0].as_py(),
        )
        states = automaton.cheapest_states(to_matrices(group), start_state, end_state)
        boundary_states = {
            "first": states[:-1],
            "last": pa.array([*states[1:-1], end_state], pa.int64()),
        }
        return pa.table(
            {"of_id": group["conv_id"], "of_part": group["part"], **boundary_states}
        )

    grouped = part_costs.withColumn("group", F.expr(f"part DIV {MATRICES_PER_GROUP}"))
    if grouped.where(F.col("group") > 0).isEmpty():
        bounded = _with_default_states(grouped)
    else:
        products = grouped.groupBy("conv_id", "group").applyInArrow(
            multiply_matrices, part_costs.schema.toNullable()
        )
        bounded = _with_states(
            grouped, "group", _find_min_cost_states(store(products), automaton)
        )
    return bounded.groupBy("conv_id", "group").applyInArrow(
        find_path, "of_id long, of_part long, first long, last long"
    )


def _with_states(rows: DataFrame, part: str, states: DataFrame) -> DataFrame:
    """Join each part's start state (``first``) and end state (``last``, null for the final part)."""
    join_condition = F.col("conv_id").eqNullSafe(F.col("of_id")) & (
        F.col(part) == F.col("of_part")
    )
    return rows.join(states, join_condition).drop("of_id", "of_part")


def _with_default_states(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"first": F.lit(0).cast("long"), "last": F.lit(None).cast("long")}
    )


def _transfer_costs(automaton: TurnAutomaton, roles: pa.Array) -> pa.Array:
    return pa.array(
        [np.ravel(automaton.transfer_costs(labels)) for labels in roles.to_pylist()]
    )


def _render_parts(
    batches: Iterator[pa.RecordBatch],
    automaton: TurnAutomaton,
    template: ChatTemplate,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=1024)
    def plan_repairs(labels, start_state, end_state):
        path = automaton.cheapest_states(
            [automaton.step_costs(label) for label in labels], start_state, end_state
        )
        states = [automaton.states[state] for state in path]
        return [
            automaton.move(*transition, label)
            for transition, label in zip(pairwise(states), labels)
        ]

    for batch in batches:
        for offset in range(0, len(batch), PARTS_PER_BATCH):
            rendered = [
                _render(
                    part,
                    plan_repairs(tuple(part["roles"]), part["first"], part["last"]),
                    automaton,
                    template,
                )
                for part in batch[offset : offset + PARTS_PER_BATCH].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rendered, schema)


def _render(
    part: dict,
    repairs: list[TurnRepair],
    automaton: TurnAutomaton,
    template: ChatTemplate,
) -> dict:
    """Render one part. A non-final part leaves its last message open, since the next part may append to it."""
    is_final = part["last"] is None
    repaired_turns = []
    for repair, text in zip(repairs, part["texts"]):
        repaired_turns += [
            *((role, "", False) for role in repair.inserted),
            (repair.role, text, repair.merged),
        ]
    if is_final:
        repaired_turns += [
            (role, "", False) for role in automaton.ending(repairs[-1].role)
        ]

    fragments, messages, offset = [], [], 0
    closing = "" if automaton.states[part["first"]] == START else template.closing
    for role, text, merged in repaired_turns:
        prefix = (
            template.joiner if merged else closing + template.opening.format(role=role)
        )
        if not (merged and messages):
            messages.append(
                {"role": role, "start": offset if merged else offset + len(prefix)}
            )
        fragments += [prefix, text]
        offset = messages[-1]["end"] = offset + len(prefix) + len(text)
        closing = template.closing

    merges = sum(repair.merged for repair in repairs)
    relabels = sum(repair.relabelled for repair in repairs)
    insertions = len(repaired_turns) - len(repairs)
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(fragments) + (closing if is_final else ""),
        "messages": messages,
        "n_turns": len(repairs),
        "n_merges": merges,
        "n_insertions": insertions,
        "n_relabels": relabels,
        "repair_cost": automaton.cost(merges, insertions, relabels),
    }
