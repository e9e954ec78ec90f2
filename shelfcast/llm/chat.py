"""Conversations as training text: a turn-order check and segments with loss flags, from a declarative template.

A template states what surrounds each turn, which roles are learned from, and
which role may follow which.  The order check is a finite-state machine folded
over the turns.  Texts can't imitate the template's control strings: every
``<|`` inside a text gets a backslash, which ``read_back`` removes again.

Defined results for odd input: null texts and roles are empty; turns sort by
number, null first, then role and text, and repeated rows stay repeated; a
null conversation id is a conversation of its own; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import digest, let


@dataclass(frozen=True)
class Template:
    """Every control string starts with ``<|``.  A turn is ``open`` role newline text ``close``."""

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    # State -> roles that may come next; a role's name is the state after it.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant",)})
    ends: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, and each further backslash in between is kept, so the step can be undone."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles end at the first newline, so one inside a role becomes a control string."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|newline|>"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|newline|>"), F.lit("\n")))


def end_state(roles: Column, template: Template) -> Column:
    """State after the last turn: a role, or ``invalid`` from the first turn that may not follow its predecessor."""

    def step(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed |= (state == before) & role.isin(*after)
        return F.when(allowed, role).otherwise("invalid")

    return F.aggregate(roles, F.lit("start"), step)


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: ``segments`` of text with a ``loss`` flag, ``formatted`` text, and ``valid`` turn order.

    A conversation is one training text, so its turns meet in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        fixed = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(fixed(F.concat(F.lit(template.open), escape_role(t["role"]), F.lit("\n"))),
                       F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss")),
                       fixed(F.lit(template.close)))

    state = end_state(F.col("turns.role"), template)
    return (chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), state.isin(*template.ends).alias("valid"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid"))


def read_back(formatted: Column, template: Template = CHAT) -> Column:
    """Turns (``role``, ``text``) of a formatted conversation."""
    opened = F.split(formatted, r"\Q" + template.open + r"\E", -1)  # the first part, before any turn, is empty
    parts = let(opened, lambda p: F.slice(p, F.lit(2), F.size(p)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(template.close))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss flag, as the model will see it after unescaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the formatted output."""
    chats = format_chats(turns).select("conv_id", "formatted", "valid", read_back(F.col("formatted")).alias("turns"),
                                       learned_text(F.col("segments")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
