"""Detect and mask PII using only built-in DataFrame functions, without a shuffle.

For each PII kind, a regex finds candidate spans, a validator such as a checksum verifies them, and
context words raise or lower their score. Candidates are leftmost matches and do not overlap within
a kind. A candidate that fails validation is dropped, and its substrings are not retried.

The patterns use possessive quantifiers and lookbehinds to run in linear time and constant stack
space on any input. This does not change what they match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from fundtally.llm import validators
from fundtally.llm.expressions import doc_id, let, extract_matches, total, text_or_empty

# Characters of context searched on each side, stopping at the nearest candidate of the same kind.
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.3

_PREFIX_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class Recognizer:
    """Detection settings for one kind of PII.

    ``supporting`` and ``doubting`` are regex alternations of context words that raise and lower the
    score, matched case-insensitively as whole words. If ``certain`` is set, validated spans are
    reported regardless of their score.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    doubting: str | None = None
    confirm: Callable[[Column], Column] | None = None
    certain: bool = False


_PHONE_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil"
)
_IP_ADDRESS_WORDS = "ip|ipv4|ipv6|address|host|client|login|adresse|dirección"
_COMMERCE_WORDS = "order|invoice|isbn|serial|sku|part|tracking"

# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# Length is the only way to tell where a space-separated IBAN ends, e.g. "BE68 5390 0754 7034 BIC".
_IBAN_FORMS = "|".join(
    rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        supporting="email|mail|contact|write|kontakt|courriel|correo",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        supporting=_IP_ADDRESS_WORDS,
        doubting="version|release|build|section",
        confirm=validators.is_ipv4,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.6,
        supporting="card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
        doubting=_COMMERCE_WORDS,
        confirm=validators.is_card_number,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.6,
        supporting=_PHONE_WORDS,
        confirm=validators.is_phone_number,
        certain=True,
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_FORMS})\b",
        score=0.8,
        supporting="iban|account|bank|konto|compte|cuenta",
        confirm=validators.is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4}(?![\w:])",
        score=0.6,
        supporting=_IP_ADDRESS_WORDS,
        doubting="fingerprint|checksum",
        confirm=validators.is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        supporting="ssn|social security|taxpayer",
        doubting=_COMMERCE_WORDS,
        confirm=validators.is_social_security_number,
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w.+-])[0-9]{9}(?![\w-])",
        score=0.25,
        supporting="routing|aba|transit",
        confirm=validators.is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+)-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=0.3,
        supporting=_PHONE_WORDS,
        doubting=_COMMERCE_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and ``masked_text`` per row. Null text is treated as empty."""
    pii_spans = explode(array(spans(text_or_empty(), recognizers, min_score)))
    rows = docs.select(
        doc_id(), text_or_empty().alias("text"), pii_spans.alias("spans")
    )
    return rows.select(
        "doc_id", "spans", mask_spans(col("text"), col("spans")).alias("masked_text")
    )


def spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of PII spans with ``kind``, ``start``, ``end`` and ``score`` fields.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code point positions, and
    the end is exclusive. Spans of different kinds may overlap.
    """

    def find_spans(text: Column) -> Column:
        candidates = array(
            *[
                _find_candidates(text, recognizer, min_score)
                for recognizer in recognizers
            ]
        )
        return flatten(transform(array_compact(candidates), _locate_spans))

    return let(text, find_spans)


def mask_spans(text: Column, pii_spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first span.
    """
    boundaries = sort_array(
        concat(
            transform(
                pii_spans, lambda span: _span_boundary(span["start"], 1, span["kind"])
            ),
            transform(
                pii_spans, lambda span: _span_boundary(span["end"], -1, span["kind"])
            ),
        )
    )

    def build_masked_text(chars: Column, boundaries: Column, depths: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(boundary: Column, i: Column) -> Column:
            prefix = substring(
                coalesce(get(boundaries, i - 1)["at"], lit(0)), boundary["at"]
            )
            placeholder = format_string("<%s>", upper(boundary["kind"]))
            return when(depths[i] == 0, concat(prefix, placeholder))

        suffix = substring(element_at(boundaries, -1)["at"], size(chars))
        return concat(array_join(transform(boundaries, render_segment), ""), suffix)

    masked = let(
        extract_matches(text, "(?s)."),
        lambda chars: let(
            boundaries,
            lambda boundaries: let(
                _prefix_sums(boundaries["step"]),
                lambda depths: build_masked_text(chars, boundaries, depths),
            ),
        ),
    )
    return when(size(pii_spans) > 0, masked).otherwise(text)


def _span_boundary(offset: Column, depth_delta: int, kind: Column) -> Column:
    return struct(
        offset.alias("at"), lit(depth_delta).alias("step"), kind.alias("kind")
    )


def _find_candidates(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return a recognizer's matches, the text between them, and their scores (null if rejected)."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def score_candidate(value: Column, i: Column) -> Column:
            window_size = lit(CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[i], window_size), left(gaps[i + 1], window_size)
            )
            score = let(
                context, lambda context: _score_match(recognizer, context, min_score)
            )
            return (
                when(recognizer.confirm(value), score) if recognizer.confirm else score
            )

        return struct(
            lit(recognizer.kind).alias("kind"),
            matches.alias("values"),
            gaps.alias("gaps"),
            transform(matches, score_candidate).alias("scores"),
        )

    gaps = split(text, recognizer.pattern)
    return let(
        extract_matches(text, recognizer.pattern),
        lambda matches: when(
            size(matches) > 0, let(gaps, lambda gaps: build_candidates(matches, gaps))
        ),
    )


def _score_match(recognizer: Recognizer, context: Column, min_score: float) -> Column:
    score = lit(recognizer.score)
    for keywords, delta in (
        (recognizer.supporting, CONTEXT_BOOST),
        (recognizer.doubting, -CONTEXT_PENALTY),
    ):
        if keywords:
            score += when(context.rlike(rf"(?iU)\b(?:{keywords})\b"), delta).otherwise(
                0
            )
    score = F.round(greatest(least(score, lit(1)), lit(0)), 2)
    return score if recognizer.certain else when(score >= min_score, score)


def _locate_spans(proposal: Column) -> Column:
    """Return the accepted spans, computing offsets from cumulative match and gap lengths."""
    matches = proposal["values"]
    gaps = proposal["gaps"]
    lengths = transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))

    def build_span(ends: Column, score: Column, i: Column) -> Column:
        end = ends[i + 1].cast("int")
        return struct(
            proposal["kind"].alias("kind"),
            (end - F.length(matches[i])).alias("start"),
            end.alias("end"),
            score.alias("score"),
        )

    candidate_spans = let(
        _prefix_sums(lengths),
        lambda ends: transform(
            proposal["scores"], lambda score, i: build_span(ends, score, i)
        ),
    )
    return F.filter(candidate_spans, lambda span: span["score"].isNotNull())


def _prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of an array, starting with 0 and ending with the total.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan(numbers: Column, initial: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def scan_in_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers) + 1, lit(_PREFIX_SUM_BLOCK_SIZE))
        blocks = transform(
            starts, lambda start: F.slice(numbers, start, _PREFIX_SUM_BLOCK_SIZE)
        )
        offsets = F.slice(
            scan(transform(blocks, total), lit(0).cast("long")), 1, size(starts)
        )
        sums = zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(
                scan(block, offset), 1, _PREFIX_SUM_BLOCK_SIZE
            ),
        )
        return flatten(sums)

    return let(numbers, scan_in_blocks)
