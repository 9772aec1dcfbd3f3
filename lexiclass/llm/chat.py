"""Chat formatting: turns of a conversation to one training string with a loss mask.

A :class:`ChatTemplate` declares the markers around a turn, which roles are trained on,
and a finite-state machine over roles that says which role may speak next. All work is
done with Spark's own functions, one conversation per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands behind the first character of a control string that was part of a text.
ESCAPE = "␛"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, trained roles and turn order of a chat format.

    ``reserved`` lists further control strings that downstream tokenizers know and that a
    text must therefore never hold in plain form. ``order`` maps a state to the roles that
    may follow it; the state after a turn is that turn's role.
    """

    turn_start: str = "<|start|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    start_state: str = "start"
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self):
        first = {s[0] for s in self.control_strings}
        if any(first & set(s[1:]) or ESCAPE in s for s in self.control_strings):
            raise ValueError("the first character of a control string may not recur inside one")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def _pattern(self, escapes: str) -> str:
        by_first: dict[str, list[str]] = {}
        for s in self.control_strings:
            by_first.setdefault(s[0], []).append(re.escape(s[1:]))
        return "|".join(
            f"(?<={re.escape(first)}){escapes}(?={ESCAPE}*(?:{'|'.join(rest)}))" for first, rest in by_first.items()
        )

    def escape(self, text: Column) -> Column:
        """Put one escape character into every control string, also into escaped ones."""
        return F.regexp_replace(text, self._pattern(""), ESCAPE)

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape` exactly."""
        return F.regexp_replace(text, self._pattern(ESCAPE), "")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, final_state, first_invalid_turn``.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored. Turns are put
    in the order of ``turn``, ties by role and text. A null role or text counts as empty; rows
    without a ``conv_id`` form one conversation; an empty table gives no rows.
    ``segments`` is an array of ``(text, loss)`` whose texts joined are ``formatted``.
    ``first_invalid_turn`` is the 0-based place of the first turn whose role the state machine
    does not allow there, else null: such a conversation is still formatted, and after the turn
    the machine goes on from that role.
    """
    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.order.items() for role in roles])
    ordered = F.sort_array(
        F.collect_list(
            F.struct(
                "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
            )
        )
    )

    def step(state: Column, turn: Column) -> Column:
        ok = F.array_contains(allowed, F.concat(state["role"], F.lit("\n"), turn["role"]))
        return F.struct(
            turn["role"].alias("role"),
            (state["place"] + 1).alias("place"),
            F.when(state["bad"].isNull() & ~ok, state["place"]).otherwise(state["bad"]).alias("bad"),
        )

    begin = F.struct(
        F.lit(template.start_state).alias("role"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("bad")
    )

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(template.turn_start), template.escape(turn["role"]), F.lit(template.text_start))
        return F.array(
            segment(head, F.lit(False)),
            segment(template.escape(turn["text"]), turn["role"].isin(*template.trained_roles)),
            segment(F.lit(template.turn_end), F.lit(False)),
        )

    return (
        turns.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", segments)).alias("segments"),
            F.aggregate("turns", begin, step).alias("end"),
        )
        .select(
            "conv_id",
            "segments",
            F.array_join("segments.text", "").alias("formatted"),
            F.col("end.role").alias("final_state"),
            F.col("end.bad").alias("first_invalid_turn"),
        )
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, as they were before formatting."""

    def literal(marker: str) -> str:
        return re.escape(marker)

    def turn(part: Column) -> Column:
        fields = F.split(part, f"{literal(template.text_start)}|{literal(template.turn_end)}", -1)
        return F.struct(template.unescape(fields[0]).alias("role"), template.unescape(fields[1]).alias("text"))

    parts = F.split(formatted, literal(template.turn_start), -1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Checksums of formatted conversations, taken from the output alone.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` and
    ``first_invalid_turn``. Compare them with digests of the source to prove that nothing was
    lost, and that the loss mask covers the trained texts and nothing else.
    """
    trained = F.filter("segments", lambda s: s["loss"])
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(trained, lambda s: template.unescape(s["text"])), "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "first_invalid_turn",
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "first_invalid_turn",
    )
