"""Conversations of typed content parts, flattened to training text with built-in expressions only.

    <|user|>
    What is in this picture?
    <|image_1|></s>
    <|assistant|>
    A lake.</s>

The parts of a turn stand on lines of their own. An attachment becomes a numbered placeholder, and is recorded
with its reference and the number of tokens that a model will expand it to. A control string inside a text gets
a backslash after its first character, or one more if it has some there already. So no text can forge a turn,
every text can be restored, and text without control strings is not touched.

Spans are offsets from 0 into the UTF-8 bytes of the text, where they can be reached without scanning it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlake.llm.columns import bind, null_to_empty

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_OPEN, _CLOSE, _END_OF_TURN = "<|", "|>", "</s>"

# The template's own markers, and those of other common templates, which tokenizers may also take for special.
CONTROL_STRINGS = (_OPEN, _CLOSE, _END_OF_TURN, "<s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    pattern = "|".join(
        rf"{re.escape(marker[0])}(?=\\*{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.regexp_replace(text, pattern, r"$0\\")


def unescape(text: Column) -> Column:
    pattern = "|".join(
        rf"(?<={re.escape(marker[0])}\\)(?=\\*{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"\\(?:{pattern})", "")


def text_parts(text: Column) -> Column:
    """The `parts` of a message that is plain text."""
    values = {"type": F.lit("text"), "text": text}
    fields = [
        values.get(name, F.lit(None)).cast(kind).alias(name)
        for name, kind in PART_FIELDS.items()
    ]
    return F.array(F.struct(*fields))


@dataclass(frozen=True)
class PartVisitor:
    """Says what each type of part becomes. Change the figures, or override a method, to suit another model.

    An attachment whose size is missing or not positive counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """A struct of either `text`, or an attachment's `type`, `uri` and `n_tokens`."""
        kind = F.coalesce(F.lower(part["type"]), F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return make_rendered_part(text=escape(null_to_empty(part["text"])))

    def visit_image(self, part: Column) -> Column:
        tiles = _normalize_size(part["width"] / self.tile_pixels) * _normalize_size(
            part["height"] / self.tile_pixels
        )
        return make_rendered_part(
            kind="image", uri=part["uri"], n_tokens=tiles * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        return make_rendered_part(
            kind="audio",
            uri=part["uri"],
            n_tokens=_normalize_size(part["seconds"]) * self.tokens_per_second,
        )

    def visit_document(self, part: Column) -> Column:
        return make_rendered_part(
            kind="document",
            uri=part["uri"],
            n_tokens=_normalize_size(part["pages"]) * self.tokens_per_page,
        )

    def visit_unknown(self, part: Column) -> Column:
        return make_rendered_part(kind="unknown", uri=part["uri"], n_tokens=F.lit(1))


def make_rendered_part(
    text: Column | None = None,
    kind: str | None = None,
    uri: Column | None = None,
    n_tokens: Column | None = None,
) -> Column:
    """The struct that a visitor's methods return."""
    values = F.struct(*map(F.lit, (text, kind, uri, n_tokens)))
    return values.cast(
        "struct<text: string, type: string, uri: string, n_tokens: long>"
    )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    learned_role: str = "assistant",
    turns_per_row: int | None = 1024,
) -> DataFrame:
    """Format messages (`conv_id`, `turn`, `role`, and `parts`, an array of structs of `PART_FIELDS`).

    Returns `conv_id`, `segment`, `text`, `n_turns`, `loss_spans` (`start`, `length`: the text parts of
    `learned_role`), `attachments` (`number`, `type`, `uri`, `start`, `n_tokens`) and `attachment_tokens`.

    Turn numbers are divided into segments of `turns_per_row`, each formatted as a row of its own, so that an
    endless conversation is spread over tasks. With None, every conversation is one row, however long.

    Every message is a turn, also a repeated one. Null turns come last, and ties are ordered by role and content.
    A null role, text or list of parts is empty, a part without a type is text, and the messages without a
    `conv_id` are one conversation. Other columns are ignored, and an empty table gives no rows.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("long")
    )
    keyed = messages.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        null_to_empty("role").alias("role"),
        "parts",
    )
    pieces = _render_parts(keyed, visitor)

    def in_order(where: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(where, F.struct(*fields))))

    is_text = F.col("type").isNull()
    return pieces.groupBy("conv_id", "segment").agg(
        F.array_join(in_order(F.lit(True), "start", "rendered")["rendered"], "").alias(
            "text"
        ),
        F.count_if(F.col("place") == 0).alias("n_turns"),
        in_order(is_text & (F.col("role") == learned_role), "start", "length").alias(
            "loss_spans"
        ),
        in_order(~is_text, "number", "type", "uri", "start", "n_tokens").alias(
            "attachments"
        ),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of unescaped `role` and `text`."""

    def parse(halves: Column) -> Column:
        role = F.substr(halves[0], F.lit(len(_OPEN) + 1))
        return F.struct(unescape(role).alias("role"), unescape(halves[1]).alias("text"))

    turns = F.array_remove(F.split(text, re.escape(f"{_END_OF_TURN}\n")), "")
    return F.transform(
        F.transform(turns, lambda turn: F.split(turn, re.escape(f"{_CLOSE}\n"), 2)),
        parse,
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """What a formatted text says within each of the spans, unescaped."""

    def cut(data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.substr(data, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return F.transform(bind(text.cast("binary"), cut), unescape)


def _render_parts(messages: DataFrame, visitor: PartVisitor) -> DataFrame:
    """One row per part, with the markers around it and the `start` and `length` of its own content."""
    conversation = Window.partitionBy("conv_id", "segment")
    position = F.row_number().over(
        conversation.orderBy(F.asc_nulls_last("turn"), "role", "parts")
    )
    counted = messages.withColumns(
        {"position": position, "last": F.greatest(F.size("parts") - 1, F.lit(0))}
    )
    parts = counted.select(
        "*", F.posexplode_outer("parts").alias("place", "part")
    ).fillna({"place": 0})
    flat = parts.select("*", F.inline(F.array(visitor.visit(F.col("part")))))

    so_far = conversation.orderBy("position", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    content = F.coalesce(
        "text", F.format_string(f"{_OPEN}%s_%d{_CLOSE}", "type", "number")
    )
    header = F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(f"{_CLOSE}\n"))
    before = F.when(F.col("place") == 0, header).otherwise("\n")
    after = F.when(F.col("place") == F.col("last"), f"{_END_OF_TURN}\n").otherwise("")
    start = (
        F.sum(F.octet_length("rendered")).over(so_far)
        - F.octet_length(after)
        - F.col("length")
    )
    return (
        flat.withColumn("number", F.count("type").over(so_far))
        .withColumns(
            {
                "rendered": F.concat(before, content, after),
                "length": F.octet_length(content),
            }
        )
        .withColumn("start", start.cast("int"))
    )


def _normalize_size(size: Column) -> Column:
    """A size in whole units, at least one. What is no number or is absurdly large counts as missing."""
    return F.greatest(F.when(size.between(0, 1e9), F.ceil(size)), F.lit(1))
