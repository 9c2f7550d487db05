"""Chats as training texts: typed content parts in order, control strings escaped, a loss mask.

A message is a row with a conversation, a turn, a role and ``parts``: an array of structs with
the fields of ``PART_FIELDS``, of type ``text``, ``image``, ``audio`` or ``document``. Each part
is visited in order: a text stays text, any other part becomes a placeholder, and what it refers
to and how many tokens it stands for are recorded. A turn reads

    <|im_start|>role
    parts<|im_end|>

``<|`` inside a text gets a backslash (``<\\|``, and so on), so control strings only ever come
from the template, and ``read_turns`` gives every role and text back unchanged.

Everything is a DataFrame expression: one shuffle by conversation and no Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT_PART, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|part|>", "<|line|>"
ATTACHMENTS = ["image", "audio", "document"]
PART_FIELDS = {
    "type": "string", "text": "string", "reference": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int",
}
#: Before and after each placeholder, and at each mark between two texts.
_PART_BORDER = r"(?=<\|({0})\|>)|(?<=<\|({0})\|>)|<\|part\|>".format("|".join(ATTACHMENTS))


@dataclass(frozen=True)
class TokenRates:
    """How many tokens a model puts in place of a placeholder."""

    image_patch: int = 28  #: pixels a side of the square that makes one token
    audio_second: float = 25.0
    document_page: int = 512


def text_parts(text: str) -> Column:
    """``parts`` of a message that holds nothing but a text (null: empty)."""
    known = {"type": F.lit("text"), "text": F.coalesce(F.col(text), F.lit(""))}
    return F.array(F.struct(*(known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PART_FIELDS.items())))


def escape(text: Column) -> Column:
    """Break control strings that stand in a text, so that ``unescape`` can restore them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _tokens(part: Column, rates: TokenRates) -> Column:
    """The tokens an attachment stands for; null where its size isn't given."""
    side = lambda name: F.ceil(part[name] / rates.image_patch)
    return (
        F.when(part["type"] == "image", side("width") * side("height"))
        .when(part["type"] == "audio", F.ceil(part["seconds"] * rates.audio_second))
        .when(part["type"] == "document", part["pages"].cast("long") * rates.document_page)
    )


def _shown(parts: str) -> Column:
    """The parts of a message as one string; a mark keeps two texts in a row apart."""
    is_text = lambda part: ~F.coalesce(part["type"].isin(ATTACHMENTS), F.lit(False))

    def visit(part: Column, i: Column) -> Column:
        follows_text = F.when(i > 0, is_text(F.get(parts, i - 1))).otherwise(False)
        text = F.concat(F.when(follows_text, NEXT_PART).otherwise(""), escape(F.coalesce(part["text"], F.lit(""))))
        return F.when(is_text(part), text).otherwise(F.concat(F.lit("<|"), part["type"], F.lit("|>")))

    return F.array_join(F.transform(parts, visit), "")


def format_chats(messages: DataFrame, conversation: str = "conv_id", rates: TokenRates = TokenRates()) -> DataFrame:
    """One row a conversation from rows of ``conversation``, ``turn``, ``role`` and ``parts``.

    * ``segments``: the formatted text in pieces, each with ``loss``: whether a model is trained
      on it. Only what assistants say is, one piece a turn. ``formatted`` joins them.
    * ``attachments``: for each placeholder in order its turn, type, reference and tokens.

    Turns come in ascending order, those without a number first; rows that share a number are
    ordered by role, then content, and repeated rows are repeated turns. A null role or text is
    empty, parts of an unknown type count as texts, and null conversations make one of their own.
    Further columns are left out. A conversation is one row, so one task holds it whole.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", NEW_LINE)
    found = F.filter("parts", lambda part: part["type"].isin(ATTACHMENTS))
    attachment = lambda part: F.struct(F.col("turn"), part["type"].alias("type"), part["reference"].alias("reference"), _tokens(part, rates).alias("tokens"))
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.coalesce(_shown("parts"), F.lit("")).alias("content"),
        F.coalesce(F.transform(found, attachment), F.array()).alias("attachments"),
    )
    chats = messages.select(F.col(conversation), turn.alias("_turn")).groupBy(conversation).agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    def pieces(x: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(START), x["role"], F.lit("\n")), F.lit(False)),
            piece(x["content"], x["role"] == "assistant"),
            piece(F.lit(END + "\n"), F.lit(False)),
        )

    return chats.select(
        conversation,
        F.flatten(F.transform("_turns", pieces)).alias("segments"),
        F.flatten(F.transform("_turns", lambda x: x["attachments"])).alias("attachments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda x: x["text"]), ""))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text: ``role``, ``text`` (its texts joined) and ``parts``.

    ``parts`` holds ``type`` and ``text``; the references of the attachments stand in
    ``attachments`` in the same order. An empty text beside an attachment isn't told apart from none.
    """

    def part(x: Column) -> Column:
        kind = F.regexp_extract(x, r"^<\|(\w+)\|>$", 1)
        return F.struct(
            F.when(kind == "", "text").otherwise(kind).alias("type"), F.when(kind == "", unescape(x)).otherwise("").alias("text")
        )

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        content = F.substring(x, F.length(role) + 2, F.length(x) - F.length(role) - len(END) - 2)
        parts = F.transform(F.split(content, _PART_BORDER), part)
        return F.struct(unescape(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"), parts.alias("parts"))

    turns = F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != ""), turn)
    text = lambda x: F.array_join(F.transform(x["parts"], lambda p: p["text"]), "")
    return F.transform(turns, lambda x: F.struct(x["role"].alias("role"), text(x).alias("text"), x["parts"].alias("parts")))


def loss_text(segments: str) -> Column:
    """All text that a model is trained on, as the assistants said it."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]), lambda x: unescape(x["text"])), "")
