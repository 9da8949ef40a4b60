"""Column expressions that render canonical turns as training text with a loss mask, and parse both back."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.columns import evaluate_once, with_columns_evaluated_once
from sparksieve.llm.chat_layouts import LAYOUTS, ROLE_NAMES, Layout, normalise_turns
from sparksieve.llm.corpus import make_temp_column_names

_OPEN, _CLOSE = "⟦", "⟧"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, the role, a newline, the text and ``turn_end``.

    Within roles and texts, both markers and the ``reserved`` control tokens are escaped as their index wrapped
    in ``⟦⟧``, as is ``⟦`` itself. This prevents text from injecting a turn and keeps escaping reversible.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            not token.strip("0123456789") or {_OPEN, _CLOSE} & set(token)
            for token in self._controls()[1:]
        ):
            raise ValueError(
                f"a control string needs more than digits, and can hold neither {_OPEN} nor {_CLOSE}"
            )
        end = self.turn_end
        overlaps = any(end.startswith(end[offset:]) for offset in range(1, len(end)))
        if overlaps or "\n" in end or end in self.turn_start:
            raise ValueError(
                "turn_end must not overlap itself, hold a line break or be part of turn_start"
            )
        if any(self.turn_start.endswith(end[:offset]) for offset in range(1, len(end))):
            raise ValueError("turn_start must not end like turn_end begins")

    def _controls(self, in_role: bool = False) -> list[str]:
        return [
            _OPEN,
            self.turn_start,
            self.turn_end,
            *self.reserved,
            *(["\n"] if in_role else []),
        ]

    def escape(self, text: Column, in_role: bool = False) -> Column:
        """Escape every control token in ``text``. If ``in_role`` is set, also escape newlines."""
        for index, token in enumerate(self._controls(in_role)):
            text = F.replace(text, F.lit(token), F.lit(f"{_OPEN}{index}{_CLOSE}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        for index, token in reversed(list(enumerate(self._controls(in_role=True)))):
            text = F.replace(text, F.lit(f"{_OPEN}{index}{_CLOSE}"), F.lit(token))
        return text

    def render(self, turns: Column) -> Column:
        """Render ``turns`` as a struct of the ``formatted`` text and its ``loss_spans``.

        Each span has a zero-based ``start`` and a ``length``, both in code points.
        """

        def escape_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start),
                self.escape(turn["role"], in_role=True),
                F.lit("\n"),
            )
            has_loss = turn["role"].isin(list(self.loss_roles))
            return F.struct(
                header.alias("header"),
                self.escape(turn["text"]).alias("text"),
                has_loss.alias("has_loss"),
            )

        def accumulate_spans(state: Column, turn: Column) -> Column:
            start = state["chars"] + F.length(turn["header"])
            length = F.length(turn["text"])
            with_span = F.array_append(
                state["spans"], F.struct(start.alias("start"), length.alias("length"))
            )
            spans = F.when(turn["has_loss"], with_span).otherwise(state["spans"])
            return F.struct(
                (start + length + len(self.turn_end)).alias("chars"),
                spans.alias("spans"),
            )

        def render_escaped(escaped_turns: Column) -> Column:
            texts = F.transform(
                escaped_turns,
                lambda turn: F.concat(
                    turn["header"], turn["text"], F.lit(self.turn_end)
                ),
            )
            initial_state = F.expr(
                "struct(0 AS chars, CAST(array() AS array<struct<start: int, length: int>>) AS spans)"
            )
            spans = F.aggregate(escaped_turns, initial_state, accumulate_spans)["spans"]
            return F.struct(
                F.array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
            )

        return evaluate_once(F.transform(turns, escape_turn), render_escaped)

    def read_turns(self, formatted: Column) -> Column:
        """Parse ``formatted`` text back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            fields = F.split(
                F.substr(segment, F.lit(len(self.turn_start) + 1)), "\n", 2
            )
            unescaped = F.transform(fields, lambda field: self.unescape(field))
            return evaluate_once(
                unescaped,
                lambda pair: F.struct(pair[0].alias("role"), pair[1].alias("text")),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        texts = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(F.array_join(texts, ""))


def format_chats(
    records: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
    role_names: Mapping[str, str] = ROLE_NAMES,
) -> DataFrame:
    """Add the columns from ``normalise_turns``, the ``formatted`` text and its ``loss_spans``, without a shuffle.

    Text is never truncated, and empty text gives a zero-length span. Records with no matching layout are retained
    with nulls. Duplicate rows are preserved, and empty input gives empty output. Other columns pass through unless
    an added column overwrites them.
    """
    normalised = normalise_turns(records, column, layouts, role_names)
    (rendered_col,) = make_temp_column_names(normalised, "rendered")
    output_columns = {
        name: F.col(rendered_col)[name] for name in ("formatted", "loss_spans")
    }
    return (
        with_columns_evaluated_once(
            normalised, **{rendered_col: template.render(F.col("turns"))}
        )
        .withColumns(output_columns)
        .drop(rendered_col)
    )
