"""Formats conversations of typed content parts as training text with loss spans, using only Spark SQL expressions.

A conversation is rendered as ``<s>`` followed by ``<|turn|>role<|says|>content</s>`` for each turn. Attachments become
numbered placeholders such as ``<|image_1|>``. To prevent control token injection, a backslash is inserted after the
first character of each control token in the input. Already escaped tokens get one more, so escaping is reversible.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
BEGIN = "<s>"
TURN = "<|turn|>"
SAYS = "<|says|>"
END = "</s>"
# Matches the position after a control token's first character. Tokenizers reserve the INST tags regardless of template.
CONTROL_TOKEN_ESCAPE_PATTERN = r"(?:(?<=<)(?=\\*+(?:\||/?s>))|(?<=\[)(?=\\*+/?INST\]))"
EXAMPLE_KEY = ("conv_id", "segment")


@dataclass(frozen=True)
class PartVisitor:
    """Estimates the token count of each content part type. Subclass it for models that count tokens differently.

    An attachment of unknown size counts as one tile, second or page. Text is estimated from words and punctuation.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 600

    def tokens(self, part: Column) -> Column:
        handlers = {
            "text": self.text,
            "image": self.image,
            "audio": self.audio,
            "document": self.document,
        }
        counts = (
            F.when(part["type"] == part_type, handler(part))
            for part_type, handler in handlers.items()
        )
        return F.coalesce(*counts, F.lit(1)).cast("long")

    def text(self, part: Column) -> Column:
        return F.regexp_count(
            F.coalesce(part["text"], F.lit("")), F.lit(r"(?U)\w+|[^\w\s]")
        )

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dimension] / self.tile_pixels)
            for dimension in ("width", "height")
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"]) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.tokens_per_page


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a ``PART_FIELDS`` struct with the given type and fields. Omitted fields are null."""
    fields["type"] = F.lit(part_type)
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){CONTROL_TOKEN_ESCAPE_PATTERN}", r"$1\\")


def unescape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){CONTROL_TOKEN_ESCAPE_PATTERN}\\", "$1")


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``content_part``) in a single shuffle.

    Returns one row per ``conv_id`` and ``segment`` with the ``formatted`` text; ``loss_spans``, the code point and
    UTF-8 byte offsets of the trained role's text; the ordered ``attachments`` with their offsets and token counts; and
    ``n_tokens``, the total with all attachments expanded. Each conversation is one segment unless ``turns_per_segment``
    splits it by turn number, which prevents a very long conversation from landing in a single task.

    Turns are ordered by number (nulls last), with ties broken by role and content. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, null parts are dropped, a missing part type defaults to text, and an
    unknown type becomes a one-token "file". Adjacent text parts are joined with a newline. Nothing is truncated. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_segment)
        if turns_per_segment
        else F.lit(0).cast("long")
    )
    keys = EXAMPLE_KEY if turns_per_segment else EXAMPLE_KEY[:1]
    turns_df = turns_df.select(
        "conv_id", segment.alias("segment"), "turn", "role", "parts"
    )
    pieces_df = _with_placeholders_and_offsets(
        _pieces(turns_df, keys, visitor, trained_role), keys
    )

    def collect_ordered(value: Column, condition: Column) -> Column:
        entry = F.struct("turn_number", "place", value.alias("value"))
        return F.sort_array(F.collect_list(F.when(condition, entry)))["value"]

    attachment = F.struct("number", "type", "uri", "turn", "start", "end", "tokens")
    return pieces_df.groupBy(*EXAMPLE_KEY).agg(
        F.array_join(collect_ordered(F.col("text"), F.lit(True)), "").alias(
            "formatted"
        ),
        collect_ordered(
            F.struct("start", "end", "byte_start", "byte_end"), F.col("trained")
        ).alias("loss_spans"),
        collect_ordered(attachment, F.col("attached")).alias("attachments"),
        F.sum("tokens").alias("n_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into each turn's unescaped ``role`` and ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, SAYS, 1)
        text = F.substring_index(F.substring_index(turn, SAYS, -1), END, 1)
        return F.struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(text).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN}\E"), lambda _, index: index > 0),
        parse_turn,
    )


def extract_trained_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                encoded, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
            )
            return unescape_control_tokens(span_bytes.cast("string"))

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # The one-element array binds the bytes to a lambda variable, so the text is encoded once rather than once per span.
    return F.transform(F.array(F.encode(formatted, "UTF-8")), concat_spans)[0]


def _ceil_units(amount: Column) -> Column:
    return F.greatest(F.ceil(amount).try_cast("int"), F.lit(1)).cast("long")


def _pieces(
    turns_df: DataFrame, keys: tuple[str, ...], visitor: PartVisitor, trained_role: str
) -> DataFrame:
    """Explode each turn into a header row, one row per content part, and an end marker row."""
    turn_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    is_first = F.col("turn_number") == 1

    def build_piece(kind: Column, text: Column, uri: Column, tokens: Column) -> Column:
        return F.struct(
            kind.alias("type"),
            text.alias("text"),
            uri.alias("uri"),
            tokens.cast("long").alias("tokens"),
        )

    def build_marker(text: Column, tokens: Column) -> Column:
        return F.array(
            build_piece(F.lit("marker"), text, F.lit(None).cast("string"), tokens)
        )

    def normalize_type(part: Column) -> Column:
        kind = F.coalesce(part["type"], F.lit("text"))
        return part.withField(
            "type",
            F.when(kind.isin("text", "image", "audio", "document"), kind).otherwise(
                "file"
            ),
        )

    def render_part(part: Column, index: Column) -> Column:
        separator = F.when(F.get("parts", index - 1)["type"] == "text", "\n")
        return build_piece(
            part["type"],
            F.concat_ws("", separator, escape_control_tokens(part["text"])),
            part["uri"],
            visitor.tokens(part),
        )

    header = F.concat_ws(
        "",
        F.when(is_first, BEGIN),
        F.lit(TURN),
        escape_control_tokens(F.col("role")),
        F.lit(SAYS),
    )
    turn_pieces = F.concat(
        build_marker(header, 3 + is_first.cast("int")),
        F.coalesce(F.transform("parts", render_part), F.array()),
        build_marker(F.lit(END), F.lit(1)),
    )
    return (
        turns_df.withColumn(
            "parts", F.transform(F.array_compact("parts"), normalize_type)
        )
        .withColumn("turn_number", F.row_number().over(turn_window))
        .select(
            *EXAMPLE_KEY,
            "turn",
            "turn_number",
            "role",
            F.posexplode(turn_pieces).alias("place", "piece"),
        )
        .select(
            *EXAMPLE_KEY,
            "turn",
            "turn_number",
            "place",
            "piece.*",
            ((F.col("role") == trained_role) & (F.col("piece.type") == "text")).alias(
                "trained"
            ),
            (~F.col("piece.type").isin("text", "marker")).alias("attached"),
        )
    )


def _with_placeholders_and_offsets(
    pieces_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Number the attachments, render their placeholders, and add character and byte offsets to every piece."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn_number", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placeholder = F.format_string("<|%s_%d|>", "type", "number")
    rendered_df = pieces_df.withColumn(
        "number", F.count_if("attached").over(running_window)
    )
    rendered_df = rendered_df.withColumn(
        "text", F.when(F.col("attached"), placeholder).otherwise(F.col("text"))
    )
    sizes = {"": F.length("text"), "byte_": F.octet_length("text")}
    ends = {
        f"{prefix}end": F.sum(size).over(running_window).cast("int")
        for prefix, size in sizes.items()
    }
    starts = {
        f"{prefix}start": F.col(f"{prefix}end") - size for prefix, size in sizes.items()
    }
    return rendered_df.withColumns(ends).withColumns(starts)
