"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Turns are globally sorted and split into chunks of bounded size, so one conversation may span many tasks. The dynamic
program runs on each chunk for every possible entry state. A second pass per conversation uses only the costs of
those chunk transitions to select the minimum-cost path. Neither pass reads the turn text.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.functions.logic import first_match
from leadloom.functions.text import null_to_empty
from leadloom.llm.joins import skew_aware_join
from leadloom.llm.steps import materialize_step
from leadloom.llm.turn_grammar import (
    CLOSING_SCRIPTS,
    EXPECTED_NEXT_ROLE,
    INITIALS,
    OTHER_INITIAL,
    SOUND,
    START,
    EditCosts,
    TurnGrammar,
)
from leadloom.session import materialize

ASCII_SPACE = " \t\n\v\f\r"
DEFECT_TYPES = ("blank", "duplicate", "truncated")
# `monotonically_increasing_id` starts the ids of partition p at p times this value.
ROW_IDS_PER_PARTITION = 1 << 33
SUMMARIES_PER_BATCH = 1000
SUMMARY_SCHEMA = """
    gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    repaired_sha256 string"""


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_size: int = 4096
) -> DataFrame:
    """Return the minimum-cost edits for rows of (`conv_id`, `turn`, `role`, `text`), one row per edit.

    `edit` is K(eep), R(erole), D(elete) or I(nsert), and `position` orders a conversation's edits. Cost ties go to the
    lexicographically smallest edit sequence. `role` and `text` hold the values after the edit; an inserted turn has
    empty text and no `turn` or `original_role`. Roles are matched by initial. `fault` is the first that applies of
    'blank', 'duplicate' (same role and text earlier in the conversation) and 'truncated' (the text does not end in
    `.`, `!` or `?`). Blank and duplicate turns are always deleted. `chunk_size` does not affect the result.

    Turns are ordered by `turn`, role and text, with nulls first. Null and empty texts are blank, a turn with a null
    role must be reassigned or deleted, and null ids form one conversation. Repeated rows are duplicates. Texts and
    conversations may be of any length. Other columns are ignored. An empty table gives an empty result.
    """
    grammar = TurnGrammar(costs)
    ordered = _with_ordered_row_ids(turns)
    chunks = materialize(
        _with_chunk_transitions(_chunk_turns(ordered, chunk_size), grammar)
    )
    turns_with_scripts = skew_aware_join(
        ordered.drop("digest", "fault"), _compute_edits(chunks, grammar), "place"
    )
    steps = F.posexplode(
        F.regexp_extract_all(F.coalesce("script", F.lit("K?")), F.lit(".."), 0)
    )
    edit = F.left("code", F.lit(1))
    is_insert = F.col("code").startswith("I")
    new_role = F.when(F.col("code").endswith("u"), "user").otherwise("assistant")
    edit_cost = first_match(
        [
            (edit == "R", costs.rerole),
            (edit == "D", costs.delete),
            (is_insert, costs.insert),
        ],
        0,
    )
    penalty = F.when(
        edit.isin("K", "R") & (F.col("fault") == "truncated"), costs.truncated
    ).otherwise(0)
    return turns_with_scripts.select("*", steps.alias("step", "code")).select(
        "conv_id",
        F.struct("place", "step").alias("position"),
        edit.alias("edit"),
        (edit_cost + penalty).cast("long").alias("cost"),
        F.when(~is_insert, F.col("fault")).alias("fault"),
        F.when(~is_insert, F.col("turn")).alias("turn"),
        F.when(~is_insert, F.col("role")).alias("original_role"),
        F.when(edit.isin("I", "R"), new_role).otherwise(F.col("role")).alias("role"),
        F.when(is_insert, "").otherwise(F.col("text")).alias("text"),
    )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return `conv_id`, `position`, `role` and `text` for each turn of the repaired conversations."""
    return edits.where("edit != 'D'").select("conv_id", "position", "role", "text")


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Return one row per conversation with its input defect counts and its repair's `cost`, `audit` and checksum.

    `gaps` counts missing turn numbers and `illegal` counts invalid role transitions. `audit` is the edit sequence.
    `repaired_sha256` is the hash of the `role:text` lines. Partial checksums cannot be merged, so each conversation
    streams through a single task, which buffers one byte per edit and no text.
    """
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text")).cast("binary")
    initial = F.left(null_to_empty(F.make_valid_utf8("original_role")), F.lit(1))
    rows = edits.select(
        "conv_id", "edit", "cost", "fault", "turn", initial, line, "position"
    )
    ordered = (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .drop("position")
    )
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(SUMMARY_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_iter = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        summaries = (
            (conv_id, *_summarize_edits(group))
            for conv_id, group in groupby(row_iter, key=itemgetter(0))
        )
        while chunk := list(islice(summaries, SUMMARIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return ordered.mapInArrow(summarize_partition, schema)


def _summarize_edits(edits: Iterable[tuple]) -> tuple:
    totals = Counter()
    audit = bytearray()
    checksum = hashlib.sha256()
    last_turn = None
    last_initial = None
    separator = b""
    for _, edit, cost, defect, turn, initial, line in edits:
        audit += edit.encode()
        totals["cost"] += cost
        totals[defect] += 1
        if edit != "I":
            totals[
                "illegal"
            ] += last_initial is not None and last_initial + initial not in (
                "su",
                "ua",
                "au",
            )
            last_initial = initial
        if turn is not None:
            totals["gaps"] += 0 if last_turn in (None, turn) else turn - last_turn - 1
            last_turn = turn
        if line is not None:
            checksum.update(separator + line)
            separator = b"\n"
    counts = (
        min(totals[name], 2**63 - 1)
        for name in ("gaps", *DEFECT_TYPES, "illegal", "cost")
    )
    return *counts, audit.decode(), checksum.hexdigest()


def _with_ordered_row_ids(turns: DataFrame) -> DataFrame:
    """Sort the turns and add `place`, a monotonically increasing row id that is consecutive within a partition.

    The input partition id breaks ties, so that even identical rows are spread across range partitions.
    """
    sort_cols = ["conv_id", "turn", "role", "text"]
    trimmed = F.btrim(null_to_empty("text"), F.lit(ASCII_SPACE))
    defect = first_match(
        [
            (trimmed == "", "blank"),
            (~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"),
        ]
    )
    digest = F.unhex(
        F.sha2(
            F.concat(F.to_json(F.struct("conv_id", "role")), null_to_empty("text")), 256
        )
    )
    partitioned = turns.select(
        *sort_cols, F.spark_partition_id().alias("origin")
    ).repartitionByRange(*sort_cols, "origin")
    indexed = partitioned.sortWithinPartitions(*sort_cols).select(
        *sort_cols, F.monotonically_increasing_id().alias("place")
    )
    return materialize_step(indexed.withColumns({"fault": defect, "digest": digest}))


def _chunk_turns(ordered: DataFrame, chunk_size: int) -> DataFrame:
    """Flag duplicates and group consecutive turns into chunks of at most `chunk_size`, one row per chunk.

    If `may_continue` is false, the chunk is the first of its conversation.
    """
    initial = F.left("role", F.lit(1))
    turns = ordered.select(
        "conv_id",
        "place",
        "digest",
        "fault",
        F.when(initial.isin(*INITIALS), initial)
        .otherwise(OTHER_INITIAL)
        .alias("initial"),
    )
    by_digest = turns.where("fault is distinct from 'blank'").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("place").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    defect = F.when(F.col("place") > F.col("original"), "duplicate").otherwise(
        F.col("fault")
    )
    boundary = F.col("place") - F.col("place") % ROW_IDS_PER_PARTITION % chunk_size
    return (
        skew_aware_join(turns, duplicates, "digest", spread="place")
        .groupBy("conv_id", boundary.alias("boundary"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "initial", defect.alias("fault")))
            ).alias("turns")
        )
        .selectExpr(
            "conv_id",
            "turns",
            "turns[0].place as first",
            "turns[0].place = boundary as may_continue",
        )
    )


def _with_chunk_transitions(chunks: DataFrame, grammar: TurnGrammar) -> DataFrame:
    return_type = pa.list_(
        pa.struct(
            {
                "entry": pa.string(),
                "script": pa.string(),
                "exit": pa.string(),
                "cost": pa.int64(),
            }
        )
    )

    @F.arrow_udf("array<struct<entry string, script string, exit string, cost long>>")
    def compute_transitions(
        patterns: pa.Array, continuation_flags: pa.Array
    ) -> pa.Array:
        @cache
        def solve(pattern: str, may_continue: bool) -> list:
            return grammar.passages(
                pattern.split(), EXPECTED_NEXT_ROLE if may_continue else [START]
            )

        return pa.array(
            map(solve, patterns.to_pylist(), continuation_flags.to_pylist()),
            return_type,
        )

    turn_codes = F.transform(
        "turns",
        lambda turn: F.concat(
            turn.initial, F.coalesce(F.left(turn.fault, F.lit(1)), F.lit(SOUND))
        ),
    )
    return chunks.withColumn(
        "passages", compute_transitions(F.array_join(turn_codes, " "), "may_continue")
    )


def _compute_edits(chunks: DataFrame, grammar: TurnGrammar) -> DataFrame:
    """Return `place`, `fault` and `script` for every turn that has a defect or needs an edit."""
    return_type = pa.list_(
        pa.struct({"first": pa.int64(), "choice": pa.int32(), "closing": pa.string()})
    )

    def find_path(conversation: pa.ListScalar) -> list[tuple]:
        chunk_starts, candidates = conversation.values.flatten()
        choices = grammar.choose(
            map(dict.values, transitions.as_py()) for transitions in candidates
        )
        closing_script = CLOSING_SCRIPTS[candidates[-1][choices[-1]]["exit"].as_py()]
        return list(
            zip(
                chunk_starts.to_pylist(),
                choices,
                [""] * (len(choices) - 1) + [closing_script],
            )
        )

    @F.arrow_udf("array<struct<first long, choice int, closing string>>")
    def find_paths(conversations: pa.Array) -> pa.Array:
        return pa.array(map(find_path, conversations), return_type)

    chunk_costs = F.struct(
        "first",
        F.transform("passages", lambda x: x.dropFields("script")).alias("offers"),
    )
    candidates = chunks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(chunk_costs)).alias("stretches")
    )
    script = F.concat(F.col("passages")[F.col("choice")].script, "closing")
    turn_scripts = F.regexp_extract_all(
        script, F.lit("(?:I.)?[DKR].(?:(?:I.)+$)?"), 0
    ).alias("script")
    return (
        chunks.join(
            candidates.select(find_paths("stretches").alias("route")).select(
                F.inline("route")
            ),
            "first",
        )
        .select(F.inline(F.arrays_zip("turns", turn_scripts)).alias("turn", "script"))
        .select("turn.place", "turn.fault", "script")
        .where("fault is not null or script not like 'K_'")
    )
