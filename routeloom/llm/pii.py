"""Finding and redacting personal data, with built-in column functions only.

Each :class:`Recognizer` works in three steps: a regular expression proposes spans, a validator
such as the Luhn or mod-97 checksum confirms them, and words nearby raise or lower their score.

It is all one projection, so nothing is shuffled. Patterns are written to scan a text once, and
offsets come from a parallel prefix sum, so a long text full of matches takes near-linear time.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from routeloom.functions.text import upper_case

MIN_SCORE = 0.5

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.3, 0.2


def passes_luhn(number: Column) -> Column:
    """Whether a text holds 13 to 19 digits with a right Luhn check digit."""
    digits = _extract_digits(number)
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: F.when(place % 2 == 0, digit)
        .otherwise(F.translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    return F.length(digits).between(13, 19) & (
        F.aggregate(terms, F.lit(0), _add) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Whether an account number leaves the remainder 1, as ISO 13616 asks."""

    def carry(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), carry)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(address: Column) -> Column:
    parts = F.split(address, r"\.")
    return F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    )


def _has_valid_hextets(address: Column) -> Column:
    """Eight groups, or three to seven and one ``::``. Shorter forms identify nobody."""
    groups = F.regexp_count(address, F.lit("[^:]+"))
    gaps = F.regexp_count(address, F.lit("::"))
    return F.when(gaps == 0, groups == 8).otherwise((gaps == 1) & groups.between(3, 7))


def _has_valid_phone_length(number: Column) -> Column:
    return F.length(_extract_digits(number)).between(9, 15)


def _is_valid_ssn(number: Column) -> Column:
    return ~number.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """One way to find one kind of personal data.

    Attributes:
        name: Tells recognizers of one kind apart.
        kind: What is found.
        pattern: A Java regular expression. Its leftmost non-overlapping matches are proposed.
        score: The score of a confirmed match without any telling words nearby.
        confirms: Whether a match is genuine. A match that fails is dropped and not tried again.
        supporting: Words that raise the score when they stand near the match.
        doubting: Words that lower it.
        hint: A cheap pattern that every text with a match holds; other texts are not scanned.
    """

    name: str
    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] = F.isnotnull
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    hint: str = "[0-9]"


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")
_HOST_WORDS = ("ip", "address", "host", "server", "client", "login")
_BANK_WORDS = ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta")

# The countries whose IBANs end with a full group of four, by the length that ISO 13616 gives them.
_FULL_GROUP_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_FULL_GROUP_IBAN = "|".join(
    rf"(?<={countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    for length, countries in _FULL_GROUP_COUNTRIES.items()
)

# These score so high that no context takes them below MIN_SCORE.
CORE_RECOGNIZERS = (
    Recognizer(
        name="email",
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        supporting=("email", "mail", "mailto", "contact", "courriel", "correo"),
        hint="@",
    ),
    Recognizer(
        name="ip",
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        confirms=_has_valid_octets,
        supporting=_HOST_WORDS,
        doubting=("version", "release", "section", "build"),
    ),
    Recognizer(
        name="card",
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        score=0.8,
        confirms=passes_luhn,
        supporting=_CARD_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        name="phone",
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirms=_has_valid_phone_length,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    # The core patterns read neighbouring numbers as one. These two go by the usual layout instead.
    Recognizer(
        name="card_layout",
        kind="card",
        pattern=r"[3-6](?<![0-9.].)[0-9]{3}(?:[0-9]{11,12}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})"
        r"(?![0-9])",
        score=0.6,
        confirms=passes_luhn,
        supporting=_CARD_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        name="phone_layout",
        kind="phone",
        pattern=r"[+(](?:(?<=\+)[0-9]{1,3} ?\()?[0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.6,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        name="iban",
        kind="iban",
        pattern=r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        r"(?![A-Za-z0-9])",
        score=0.8,
        confirms=passes_mod_97,
        supporting=_BANK_WORDS,
    ),
    # After a full last group, the pattern above takes a word such as BIC or EUR for one more.
    Recognizer(
        name="iban_length",
        kind="iban",
        pattern=rf"[A-Z](?<![A-Za-z0-9].)[A-Z](?:{_FULL_GROUP_IBAN})(?![A-Za-z0-9])",
        score=0.8,
        confirms=passes_mod_97,
        supporting=_BANK_WORDS,
    ),
    # Global addresses start with 2 or 3, and local ones with f.
    Recognizer(
        name="ipv6",
        kind="ip",
        pattern=r"[23Ff](?<![A-Za-z0-9].)[0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,8}+"
        r"(?![A-Za-z0-9])",
        score=0.7,
        confirms=_has_valid_hextets,
        supporting=_HOST_WORDS,
    ),
    # These two have no checksum, and reach MIN_SCORE only with a supporting word.
    Recognizer(
        name="national_phone",
        kind="phone",
        pattern=r"[0-9](?<![0-9+.-].)[0-9]{2,4}[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        score=0.3,
        confirms=_has_valid_phone_length,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        name="ssn",
        kind="ssn",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        confirms=_is_valid_ssn,
        supporting=("ssn", "social security"),
        doubting=_SERIAL_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in the whole ``text``, one row for each row.

    A span has ``kind``, ``start``, ``end``, ``score`` and ``recognizer``. Offsets count code points
    from 0, and the end is exclusive. Spans are ordered by kind, as the recognizers first name
    them, then by start. Spans may overlap, but none lies inside another of its kind.

    A null or empty text has no spans. Repeated rows and null ids pass as they are, and all other
    columns are ignored.
    """
    return docs.select(
        "doc_id", _detect_spans(_text_column(), recognizers, min_score).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one tag, that of the first. Where a text changes, ``length_column``
    gets its new length, if there is such a column. All rows and all other columns stay as they
    are, and so does a text without spans, be it null or empty.
    """
    text = _text_column()
    redacted = _let(
        _detect_spans(text, recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)),
    )
    changes = {"text": F.col("redacted"), length_column: F.length("redacted")}

    def column(field: StructField) -> Column:
        given = F.col("doc")[field.name]
        if field.name in changes:
            given = F.coalesce(changes[field.name].cast(field.dataType), given)
        return given.alias(field.name)

    both = docs.select(F.struct("*").alias("doc"), redacted.alias("redacted"))
    return both.select(*map(column, docs.schema))


def _text_column() -> Column:
    return F.col("text").cast("string")


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))
    kinds = dict.fromkeys(recognizer.kind for recognizer in recognizers)

    def of_kind(kind: str, hinted: Column) -> Column:
        found = [
            F.when(
                hinted[hints.index(recognizer.hint)],
                _find_candidate_spans(text, recognizer),
            )
            for recognizer in recognizers
            if recognizer.kind == kind
        ]
        return F.flatten(F.array_compact(F.array(*found)))

    def accepted(spans: Column) -> Column:
        return _drop_nested_spans(
            F.filter(spans, lambda span: span["score"] >= min_score)
        )

    by_kind = _let(
        F.array(*(text.rlike(hint) for hint in hints)),
        lambda hinted: F.array(*(of_kind(kind, hinted) for kind in kinds)),
    )
    return F.flatten(F.transform(by_kind, accepted))


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """The spans of one recognizer, unconfirmed ones without a score; null if there is no match."""

    def spans(matches: Column, gaps: Column, wide: Column) -> Column:
        def span(end: Column, place: Column) -> Column:
            match = matches[place]
            start = end - F.length(match)
            before = _slice_utf32(
                wide, F.greatest(start - _CHARS_BEFORE, F.lit(0)), start
            )
            after = _slice_utf32(wide, end, end + _CHARS_AFTER)
            score = _score_match(recognizer, F.concat_ws(" ", before, after))
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                start.alias("start"),
                end.alias("end"),
                F.when(recognizer.confirms(match), score).alias("score"),
                F.lit(recognizer.name).alias("recognizer"),
            )

        strides = F.transform(
            matches, lambda match, place: F.length(gaps[place]) + F.length(match)
        )
        return F.transform(_prefix_scan(strides, _add), span)

    def located(matches: Column) -> Column:
        return _let(
            F.split(text, recognizer.pattern),
            lambda gaps: _let(
                F.encode(text, "UTF-32"), lambda wide: spans(matches, gaps, wide)
            ),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, located(matches)),
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = F.lit(recognizer.score)
    for words, change in (
        (recognizer.supporting, _SUPPORT),
        (recognizer.doubting, -_DOUBT),
    ):
        if words:
            any_word = (
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
            )
            score += F.when(context.rlike(any_word), change).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)


def _drop_nested_spans(spans: Column) -> Column:
    """The spans by start, without those inside another. Of equal spans the first stays."""

    def uncovered(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered, lambda span, place: span["end"] > _before(reach, place)
        )

    return _with_running_max_end(spans, uncovered)


def _slice_utf32(wide: Column, start: Column, end: Column) -> Column:
    """In UTF-32 a slice takes time by its own length, and not by its distance from the start."""
    # The decoder swallows a leading byte order mark, so it is given one that is not the text's.
    marked = F.concat(
        F.lit(b"\0\0\xfe\xff"), F.substr(wide, 4 * start + 1, 4 * (end - start))
    )
    return F.decode(marked, "UTF-32")


def _redact_spans(text: Column, spans: Column) -> Column:
    def joined(ordered: Column, reach: Column, wide: Column) -> Column:
        def up_to_tag(span: Column, place: Column) -> Column:
            kept_from = _before(reach, place)
            tag = F.format_string("<%s>", upper_case(span["kind"]))
            kept = _slice_utf32(wide, kept_from, span["start"])
            return F.when(span["start"] >= kept_from, F.concat(kept, tag))

        tail = _slice_utf32(
            wide, F.element_at(reach, -1), F.shiftright(F.length(wide), 2)
        )
        return F.concat_ws("", F.transform(ordered, up_to_tag), tail)

    return _let(
        F.encode(text, "UTF-32"),
        lambda wide: _with_running_max_end(
            spans, lambda ordered, reach: joined(ordered, reach, wide)
        ),
    )


def _with_running_max_end(
    spans: Column, use: Callable[[Column, Column], Column]
) -> Column:
    """``use`` the spans by start, longer ones first, and the furthest end up to each of them."""

    def compare(one: Column, other: Column) -> Column:
        by_start = one["start"] - other["start"]
        return F.when(by_start != 0, by_start).otherwise(other["end"] - one["end"])

    return _let(
        F.array_sort(spans, compare),
        lambda ordered: _let(
            _prefix_scan(ordered["end"], F.greatest), lambda ends: use(ordered, ends)
        ),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Running sums or maxima of numbers that are not negative, by doubling the stride."""

    def stride(partial: Column, power: Column) -> Column:
        distance = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            partial, lambda own, at: combine(own, _before(partial, at, distance))
        )

    def scan(values: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
        return F.aggregate(powers, values, stride)

    return _let(numbers, scan)


def _before(numbers: Column, place: Column, distance: Column | int = 1) -> Column:
    return F.coalesce(F.get(numbers, place - distance), F.lit(0))


def _add(one: Column, other: Column) -> Column:
    return one + other


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is mentioned."""
    return F.transform(F.array(value), use)[0]
