"""Normalise chat records of different layouts into canonical turns, using only built-in DataFrame functions.

A record's nested field paths, such as ``messages[].role``, are hashed into a fingerprint, and the fingerprint
selects the declared ``Layout`` that parses it. A table can therefore mix layouts from row to row, and a new
layout needs only a declaration, not new parsing code.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.columns import evaluate_once, with_columns_evaluated_once
from sparksieve.llm.corpus import make_temp_column_names
from sparksieve.operators.ordering import with_range_partitioned_running_total
from sparksieve.operators.relational import join_null_safe, count_by
from sparksieve.storage.scratch import save_with_count

TURNS_TYPE = "array<struct<role: string, text: string>>"
# Maps role aliases used by public chat datasets to the three canonical roles.
ROLE_NAMES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
}


def _extract_text(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


@dataclass(frozen=True)
class FieldTurn:
    """A single turn with a fixed ``role``, whose text is read from ``path``.

    Any non-empty text at ``context`` is appended after a blank line. An ``optional`` turn is omitted when its
    text is missing or null.
    """

    role: str
    path: str
    context: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path that is read to whether it is required."""
        return {self.path: not self.optional} | (
            {self.context: False} if self.context else {}
        )

    def turns(self, record: Column) -> Column:
        """Return this turn as a single-element array, or an empty array if it is omitted."""
        text = _extract_text(record, self.path)
        context = (
            [F.nullif(_extract_text(record, self.context), F.lit(""))]
            if self.context
            else []
        )
        turn = F.array(
            _make_turn(F.lit(self.role), F.concat_ws("\n\n", text, *context))
        )
        return F.slice(turn, 1, text.isNotNull().cast("int")) if self.optional else turn


@dataclass(frozen=True)
class MessageList:
    """One turn per element of the array at ``path``. ``role`` and ``text`` are paths relative to each element.

    If ``part_text`` is set, the text may also be a list of parts, each a string or an object with a string at that
    path. Parts are joined with newlines, and those without text, such as images, are skipped.
    """

    path: str
    role: str
    text: str
    part_text: str | None = None

    def paths(self) -> dict[str, bool]:
        """Map each field path that is read to whether it is required."""
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{self.text}": True}

    def turns(self, record: Column) -> Column:
        """Return an array with one turn per message."""
        messages = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.transform(
            messages,
            lambda message: _make_turn(
                _extract_text(message, self.role), self._text_of(message)
            ),
        )

    def _text_of(self, message: Column) -> Column:
        def extract_part_text(part: Column) -> Column:
            is_string = F.schema_of_variant(part) == "STRING"
            return F.when(is_string, part.cast("string")).otherwise(
                _extract_text(part, self.part_text)
            )

        if not self.part_text:
            return _extract_text(message, self.text)
        parts = F.try_variant_get(message, f"$.{self.text}", "array<variant>")
        return F.coalesce(
            F.array_join(F.transform(parts, extract_part_text), "\n"),
            _extract_text(message, self.text),
        )


Layout = Sequence[FieldTurn | MessageList]

_SYSTEM = FieldTurn("system", "system", optional=True)
LAYOUTS: Mapping[str, Layout] = {
    "messages": [_SYSTEM, MessageList("messages", "role", "content", part_text="text")],
    "speakers": [_SYSTEM, MessageList("conversations", "from", "value")],
    "dialog": [MessageList("dialog.turns", "author.role", "text")],
    "prompt": [
        _SYSTEM,
        FieldTurn("user", "prompt"),
        FieldTurn("assistant", "completion"),
    ],
    "instruction": [
        _SYSTEM,
        FieldTurn("user", "instruction", context="input"),
        FieldTurn("assistant", "output"),
    ],
    "question": [
        FieldTurn("user", "question", context="context"),
        FieldTurn("assistant", "answer"),
    ],
}


def field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct field paths, up to ``depth`` levels deep. ``[]`` denotes array elements."""
    empty_array = F.array().cast("array<string>")
    fields = value.try_cast("map<string, variant>")
    if depth == 1:
        return F.coalesce(F.map_keys(fields), empty_array)

    def collect_paths(field: Column) -> Column:
        def with_child_paths(elements: Column) -> Column:
            children = F.coalesce(elements, F.array(field["value"]))
            child_paths = F.array_distinct(
                F.flatten(
                    F.transform(children, lambda child: field_paths(child, depth - 1))
                )
            )
            prefix = F.concat(
                field["key"], F.when(elements.isNull(), ".").otherwise("[].")
            )
            return F.array_prepend(
                F.transform(child_paths, lambda path: F.concat(prefix, path)),
                field["key"],
            )

        return evaluate_once(
            field["value"].try_cast("array<variant>"), with_child_paths
        )

    return F.coalesce(
        F.flatten(F.transform(F.map_entries(fields), collect_paths)), empty_array
    )


def _enumerate_path_sets(layout: Layout) -> list[tuple[str, ...]]:
    """Return the layout's required paths plus each subset of its optional paths, as sorted tuples."""
    paths = {
        path: is_required
        for part in layout
        for path, is_required in part.paths().items()
    }
    optional = [path for path, is_required in paths.items() if not is_required]
    omitted_sets = chain.from_iterable(
        combinations(optional, count) for count in range(len(optional) + 1)
    )
    return [tuple(sorted(paths.keys() - set(omitted))) for omitted in omitted_sets]


def normalise_turns(
    records: DataFrame,
    column: str = "record",
    layouts: Mapping[str, Layout] = LAYOUTS,
    role_names: Mapping[str, str] = ROLE_NAMES,
) -> DataFrame:
    """Parse the JSON string or struct in ``column`` and add ``fingerprint``, ``layout`` and ``turns``, without a shuffle.

    The fingerprint covers only paths that some layout reads, so ids and other metadata don't affect it.
    Null roles and texts become empty strings, and roles are mapped through ``role_names``. Records that are null,
    malformed, or match no layout or several are retained with a null layout and null turns. Duplicate rows are
    preserved, and empty input gives empty output. Other columns pass through unless an added column overwrites them.
    """
    path_sets = [
        (paths, name)
        for name, layout in layouts.items()
        for paths in _enumerate_path_sets(layout)
    ]
    if len(dict(path_sets)) < len(path_sets):
        raise ValueError(
            "two layouts have the same paths, so no fingerprint could tell them apart"
        )
    known_paths = sorted({path for paths, _ in path_sets for path in paths})
    depth = 1 + max(path.count(".") for path in known_paths)
    record_col, fingerprint_col, layout_col, turns_col = make_temp_column_names(
        records, "record", "fingerprint", "layout", "turns"
    )

    json_text = (
        F.col(column) if dict(records.dtypes)[column] == "string" else F.to_json(column)
    )
    found_paths = F.sort_array(
        F.array_intersect(field_paths(F.col(record_col), depth), F.lit(known_paths))
    )
    layout_lookup = F.create_map(
        *chain.from_iterable(
            (F.xxhash64(F.lit(list(paths))), F.lit(name)) for paths, name in path_sets
        )
    )
    turn_exprs = [
        F.when(
            F.col(layout_col) == name,
            F.concat(*[part.turns(F.col(record_col)) for part in parts]),
        )
        for name, parts in layouts.items()
    ]

    def normalise_role(turn: Column) -> Column:
        role_cases = [
            F.when(turn["role"] == name, role) for name, role in role_names.items()
        ]
        return turn.withField("role", F.coalesce(*role_cases, turn["role"]))

    df = with_columns_evaluated_once(
        records, **{record_col: F.try_parse_json(json_text)}
    )
    df = with_columns_evaluated_once(df, **{fingerprint_col: F.xxhash64(found_paths)})
    df = df.withColumn(layout_col, F.try_element_at(layout_lookup, fingerprint_col))
    df = with_columns_evaluated_once(
        df,
        **{
            turns_col: F.transform(F.coalesce(*turn_exprs), normalise_role).cast(
                TURNS_TYPE
            )
        },
    )
    output_columns = {
        "fingerprint": F.col(fingerprint_col),
        "layout": F.col(layout_col),
        "turns": F.col(turns_col),
    }
    return df.withColumns(output_columns).drop(
        record_col, fingerprint_col, layout_col, turns_col
    )


def _split_oversized_parts(
    turns: DataFrame, turns_per_part: int, max_part_rows: int
) -> DataFrame:
    """Reassign ``part`` by row rank instead of turn number in conversations that have an oversized part."""
    oversized_parts = count_by(turns, "conv_id", "part").filter(
        F.col("count") > max_part_rows
    )
    skewed_ids, num_skewed = save_with_count(
        oversized_parts.select("conv_id").distinct()
    )
    if not num_skewed:
        return turns
    # Break ties by input partition id, so that even exact duplicates are ranked across multiple tasks.
    skewed_turns = join_null_safe(
        turns.withColumn("tie", F.spark_partition_id()),
        skewed_ids,
        ["conv_id"],
        "left_semi",
    )
    ranked = with_range_partitioned_running_total(
        skewed_turns,
        ["conv_id"],
        ["part", "turn", "role", "content", "tie"],
        F.lit(1),
        "rank",
    )
    reassigned = ranked.withColumn(
        "part", F.expr(f"(rank - 1) div {turns_per_part}")
    ).select(*turns.columns)
    return join_null_safe(turns, skewed_ids, ["conv_id"], "left_anti").union(reassigned)


def group_turns_into_records(
    df: DataFrame, turns_per_part: int = 256, max_part_rows: int = 4096
) -> DataFrame:
    """Aggregate one row per turn into one ``record`` in the ``messages`` layout per ``conv_id`` and ``part``.

    A part covers ``turns_per_part`` consecutive values of ``turn``, starting at 0, so a very long conversation is
    distributed across tasks. Concatenating its formatted parts in order gives the formatted conversation. Rows
    with a null turn number go into a separate, final part. Rows with the same turn number are all retained, ordered
    by ``role`` and ``text`` with nulls treated as empty strings. If such rows would push a part over
    ``max_part_rows``, the whole conversation is split every ``turns_per_part`` rows instead, in the same order.

    Rows with a null ``conv_id`` form one conversation. Empty input gives empty output, and other columns are ignored.
    """
    turn = F.col("turn").cast("long")
    part = F.coalesce(
        F.floor(turn.cast("decimal(19)") / turns_per_part).cast("long"),
        F.lit(2**63 - 1),
    )
    message_columns = [
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    ]
    turns = df.select(
        "conv_id", part.alias("part"), turn.alias("turn"), *message_columns
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", F.struct("role", "content").alias("message")))
    )
    parts = _split_oversized_parts(turns, turns_per_part, max_part_rows).groupBy(
        "conv_id", "part"
    )
    return parts.agg(
        F.struct(sorted_turns["message"].alias("messages")).alias("record")
    )
