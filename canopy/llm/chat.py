"""Chat formatting: conversations as training text with a loss mask.

A declarative template names the marks around a turn, the roles whose text counts for the
loss, and the turn order as a finite-state machine.  Formatting gives each conversation's
text segments with one loss flag each.  Control strings (all begin with ``<|``) that occur
inside a text get a backslash after the ``<``, so a text can neither open nor close a turn, and
``parse_turns`` gives back exactly what went in.

Only DataFrame functions are used: one grouping by conversation, then array expressions.

Defined results: rows go by turn, then role, then text; repeated rows stay repeated turns;
null texts and roles count as empty; a null ``conv_id`` is a conversation of its own; an
empty table has no conversations; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles carry loss, and which role may follow which."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    #: State -> role -> next state.  A role that is missing in a state breaks the order.
    order: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "system", "user": "user"},
            "system": {"user": "user"},
            "user": {"assistant": "assistant"},
            "assistant": {"user": "user"},
        }
    )


#: Stands for a line break inside a role, which would otherwise end the role.
_BREAK = "<|n|>"


def escape(text: Column) -> Column:
    """Take the control meaning from every ``<|`` in ``text``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _first_break(turns: Column, template: ChatTemplate) -> Column:
    """Position (from 1) of the first turn that the template's order doesn't allow, else null."""
    steps = {f"{state}\n{role}": to for state, roles in template.order.items() for role, to in roles.items()}
    table = F.create_map(*[F.lit(x) for pair in steps.items() for x in pair])

    def step(seen: Column, turn: Column) -> Column:
        to = F.try_element_at(table, F.concat(seen["state"], F.lit("\n"), turn["role"]))
        return F.struct(to.alias("state"), (seen["n"] + F.when(seen["state"].isNotNull(), 1).otherwise(0)).alias("n"))

    first = F.struct(F.lit(template.start).cast("string").alias("state"), F.lit(0).alias("n"))
    return F.aggregate(turns, first, step, lambda seen: F.when(seen["state"].isNull(), seen["n"]))


def format_conversations(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text).

    ``segments`` holds (text, loss) in order, ``formatted`` their whole text, and
    ``first_break`` the first turn out of order (null where the order is valid).
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_BREAK))
        parts = [
            (F.concat(F.lit(template.begin), role, F.lit("\n")), F.lit(False)),
            (escape(turn["text"]), turn["role"].isin(*template.loss_roles)),
            (F.lit(template.end), F.lit(False)),
        ]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    cut = turns.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _first_break(F.col("turns"), template).alias("first_break"),
    )
    return cut.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def parse_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) of a formatted conversation."""
    template = template or ChatTemplate()
    blocks = F.split(formatted, f"\\Q{template.end}\\E")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)  # nothing follows the last end mark

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.substring(head, F.lit(len(template.begin) + 1), F.length(head))
        text = F.substring(block, F.length(head) + 2, F.length(block))
        role = unescape(F.replace(role, F.lit(_BREAK), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
