r"""Format multimodal conversations containing text, images, audio and documents.

Each turn is rendered as `<|im_start|>role\ncontent<|im_end|>\n`. A visitor flattens its typed parts
in order. Text parts are rendered inline. Other parts produce a placeholder such as `<|image|>` and
an attachment record with the source and the number of tokens the model's encoder will substitute.

All control tokens start with `<|`. A backslash is inserted after this prefix in text and roles, so
user input cannot inject a turn or an attachment placeholder. `unescape` restores the original text
exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_SEGMENT = 256
PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)

_OPENING, _ESCAPED_OPENING = "<|", "<|\\"
_LINE_BREAK_IN_ROLE = "<|newline|>"


def escape(text: Column) -> Column:
    """Escape control tokens in `text`, treating null as an empty string."""
    return F.replace(
        F.coalesce(text, F.lit("")), F.lit(_OPENING), F.lit(_ESCAPED_OPENING)
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.replace(text, F.lit(_ESCAPED_OPENING), F.lit(_OPENING))


def text_part(text: Column) -> Column:
    """Wrap `text` in a `PART_SCHEMA` struct."""
    return F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA)


def segment_index(turn: Column, turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    """Return the index of the `format_conversations` segment that contains `turn`."""
    return F.floor(turn / turns_per_segment)


@dataclass(frozen=True)
class PartVisitor:
    """Render parts by type and compute token counts for attachments.

    Images use one token per square patch, audio a fixed number per second, and documents a fixed
    number per page. An attachment with a missing or non-positive size counts as one token. A null
    type is treated as text, and an unknown type as a generic attachment. Subclasses can override
    the `visit_` methods to support other encoders.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a part's rendered `text` and its `attachment` record (null for text parts)."""
        part_type = part["type"]
        return (
            F.when(_is_text(part), self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.placeholder(part, "<|attachment|>", F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return F.struct(
            escape(part["text"]).alias("text"), F.lit(None).alias("attachment")
        )

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder(part, "<|image|>", F.when(n_cols > 0, n_cols * n_rows))

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            part, "<|audio|>", F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        pages = part["pages"].cast("long")
        return self.placeholder(part, "<|document|>", pages * self.tokens_per_page)

    def placeholder(self, part: Column, marker: str, n_tokens: Column) -> Column:
        """Build the `text` and `attachment` struct for a part rendered as `marker`."""
        n_tokens = (
            F.greatest(n_tokens.try_cast("int"), F.lit(1))
            .cast("long")
            .alias("n_tokens")
        )
        record = F.struct(
            part["type"].alias("type"), part["uri"].alias("uri"), n_tokens
        )
        return F.struct(F.lit(marker).alias("text"), record.alias("attachment"))


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply the chat template to the conversations in `turns` (`conv_id`, `turn`, `role`).

    `parts` is an array of `PART_SCHEMA` structs per turn, defaulting to a single part built from
    the `text` column. Returns `conv_id`, `segment`, `n_turns`, `text`, `loss_spans`, `attachments`
    and `attachment_tokens`. Loss spans (`start`, `length`) cover the text parts of `trained_role`.
    Each attachment has a `type`, `uri`, `n_tokens` and the `start` of its placeholder. Offsets are
    zero-based and measured in code points.

    Turns are grouped into one row per segment (`turn // turns_per_segment`). Typical conversations
    fit in one row, while very long ones are split across tasks and can be reassembled by
    concatenating their text in `segment` order. Null roles, texts and part lists are treated as
    empty. Null turn numbers sort first. Turns with duplicate numbers are all kept and ordered by
    formatted text. Rows with a null `conv_id` form one conversation.
    """
    # Shuffle the raw turns before markers and attachment records increase the row size.
    partitioned_turns = turns.select(
        "conv_id",
        "turn",
        "role",
        segment_index(F.col("turn"), turns_per_segment).alias("segment"),
        (F.col("text") if parts is None else parts).alias("content"),
    ).repartition("conv_id", "segment")
    content = F.col("content")
    parts = (
        F.array(text_part(content)) if parts is None else _merge_adjacent_texts(content)
    )
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_LINE_BREAK_IN_ROLE))
    rendered_turns = partitioned_turns.select(
        "conv_id",
        "turn",
        "segment",
        F.col("role").eqNullSafe(trained_role).alias("is_trained"),
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        F.transform(parts, lambda part: visitor.visit(part)).alias("parts"),
    ).withColumn(
        "text", F.concat("header", F.array_join("parts.text", ""), F.lit(TURN_END))
    )

    window = Window.partitionBy("conv_id", "segment").orderBy("turn", "text", "parts")
    end = F.sum(F.length("text")).over(window.rowsBetween(Window.unboundedPreceding, 0))
    turns_with_offsets = rendered_turns.withColumn(
        "start", end - F.length("text")
    ).withColumn(
        "part_starts",
        _start_offsets(F.col("start") + F.length("header"), F.col("parts.text")),
    )

    def build_loss_span(part: Column, index: Column) -> Column:
        start = F.col("part_starts")[index]
        length = F.length(part["text"])
        in_loss_mask = F.col("is_trained") & part["attachment"].isNull() & (length > 0)
        return F.when(
            in_loss_mask, F.struct(start.alias("start"), length.alias("length"))
        )

    def build_attachment(part: Column, index: Column) -> Column:
        return part["attachment"].withField("start", F.col("part_starts")[index])

    turn = F.struct(
        "start",
        "text",
        F.array_compact(F.transform("parts", build_loss_span)).alias("spans"),
        F.array_compact(F.transform("parts", build_attachment)).alias("attachments"),
    )
    attachments = F.flatten("turns.attachments")
    return (
        turns_with_offsets.groupBy("conv_id", "segment")
        .agg(
            F.count("*").alias("n_turns"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
        .select(
            "conv_id",
            "segment",
            "n_turns",
            F.array_join("turns.text", "").alias("text"),
            F.flatten("turns.spans").alias("loss_spans"),
            attachments.alias("attachments"),
            F.aggregate(
                attachments["n_tokens"], F.lit(0).cast("long"), lambda a, b: a + b
            ).alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into turns with `role` and unescaped `text`, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split(F.replace(turn, F.lit(TURN_END)), "\n", 2)[i] for i in (0, 1)
        )
        role = F.replace(role, F.lit(_LINE_BREAK_IN_ROLE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text in `loss_spans`, concatenating it without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(formatted.substr(span["start"].cast("int") + 1, span["length"]))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _merge_adjacent_texts(parts: Column) -> Column:
    """Merge adjacent text parts so a control token split across them is still escaped."""

    def merge_part(acc: Column, part: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        merged = text_part(F.concat_ws("", last["text"], part["text"]))
        return F.when(
            (F.size(acc) > 0) & _is_text(last) & _is_text(part),
            F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged),
        ).otherwise(F.array_append(acc, part))

    empty_parts = F.array().cast(f"array<{PART_SCHEMA}>")
    return F.aggregate(F.coalesce(parts, empty_parts), empty_parts, merge_part)


def _start_offsets(base_offset: Column, texts: Column) -> Column:
    """Return the start offset of each consecutive text, followed by the final end offset."""
    return F.aggregate(
        texts,
        F.array(base_offset),
        lambda starts, text: F.array_append(
            starts, F.element_at(starts, -1) + F.length(text)
        ),
    )
