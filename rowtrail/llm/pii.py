"""Detect and redact PII by anchor expansion, in a single pass over the texts and without a shuffle.

One Aho-Corasick automaton finds every anchor: at-signs, digits, URL schemes and keywords such as "iban". The parsers in
``pii_parsers`` look for boundaries and validate checksums only around anchors, so plain text costs one step per character.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.pii_parsers import ACCENT_PLACEHOLDER, KINDS, PiiKind
from rowtrail.llm.text import iter_decoded_texts
from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

ACCENTED_LETTER_PATTERN = re.compile(r"[\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class PiiScanner:
    """Scans one text at a time for PII. Matches of a kind are leftmost and non-overlapping; failed ones are not retried."""

    def __init__(self, kinds: Sequence[PiiKind] = KINDS):
        self.kinds = kinds
        kind_indices_by_anchor = defaultdict(list)
        for kind_index, kind in enumerate(kinds):
            for anchor in kind.anchors:
                kind_indices_by_anchor[anchor].append(kind_index)
        self.automaton = ahocorasick.Automaton()
        for anchor, kind_indices in kind_indices_by_anchor.items():
            self.automaton.add_word(anchor, (len(anchor), kind_indices))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        # Accents matter only for email addresses. Characters map one-to-one, so code point offsets are preserved.
        ascii_text = (
            (
                ACCENTED_LETTER_PATTERN.sub(ACCENT_PLACEHOLDER, text)
                if "@" in text
                else text
            )
            .encode("ascii", "replace")
            .decode()
        )
        lower_text = ascii_text.lower()
        min_starts, matches = [0] * len(self.kinds), []
        for last, (length, kind_indices) in self.automaton.iter(lower_text):
            start = last + 1 - length
            for kind_index in kind_indices:
                if start >= min_starts[kind_index]:
                    kind = self.kinds[kind_index]
                    result = kind.parse(
                        ascii_text if kind.reads_case else lower_text,
                        start,
                        last + 1,
                        min_starts[kind_index],
                    )
                    min_starts[kind_index] = result.end
                    if result.valid:
                        matches.append((kind_index, result.start, result.end))
        return [
            (self.kinds[kind_index].name, start, end)
            for kind_index, start, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_pii_spans(text: Column | str, kinds: Sequence[PiiKind] = KINDS) -> Column:
    """Return all PII spans in a text as end-exclusive code point offsets, ordered by kind and then start.

    Spans of different kinds may overlap. A null or empty text has none. Only this column is read, so duplicate rows
    get identical spans, other columns are ignored, and an empty table stays empty.
    """
    scanner = PiiScanner(kinds)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in iter_decoded_texts(texts)],
            ARROW_SPANS_TYPE,
        )

    return F.arrow_udf(scan_batch, SPANS_TYPE)(text)


def redact_pii(docs: DataFrame, kinds: Sequence[PiiKind] = KINDS) -> DataFrame:
    """Replace each PII span in ``text`` with a marker such as ``[EMAIL]``. Overlapping spans share the first one's marker.

    All rows are preserved, including duplicates, and nothing else in them changes. A null text stays null.
    """
    scanner = PiiScanner(kinds)

    def redact_or_null(texts: pa.Array) -> pa.Array:
        text_pairs = (
            (text, scanner.redact(text)) for text in iter_decoded_texts(texts)
        )
        return pa.array(
            [
                None if redacted == original else redacted
                for original, redacted in text_pairs
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(F.arrow_udf(redact_or_null, "string")("text"), "text")
    )
