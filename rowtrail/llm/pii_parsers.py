"""Parsers that expand an anchor match to the boundaries of a PII value and validate it.

Each parser receives the text normalized to lowercase ASCII, the ``start`` and ``end`` offsets of an anchor, and
``floor``, the offset up to which earlier matches of the same kind have consumed the text. It returns the parsed span
and whether it is valid. In the normalized text, ``ACCENT_PLACEHOLDER`` replaces any accented Latin letter.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

ALPHANUMERIC = frozenset(string.ascii_lowercase + string.digits)
LOCAL_PART_CHARACTERS = ALPHANUMERIC | frozenset("._%+-")
ACCENT_PLACEHOLDER = "\x1a"
ACCENTED_LOCAL_PART_CHARACTERS = LOCAL_PART_CHARACTERS | {ACCENT_PLACEHOLDER}
IPV6_CHARACTERS = frozenset(string.digits + "abcdef:")
STREET_LOOK_BACK = 60

DOMAIN_PATTERN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
ACCENTED_DOMAIN_PATTERN = re.compile(
    rf"[a-z0-9{ACCENT_PLACEHOLDER}-]++(?:\.[a-z0-9{ACCENT_PLACEHOLDER}-]++)++"
)
OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++"
)
DOTTED_NUMBER_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_OR_NUMBER_PATTERN = re.compile(r"[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])|[0-9]+")
NUMBER_BEFORE = re.compile(r"(?<=[0-9][ -])")
NUMBER_AFTER = re.compile(r"[ -][0-9]")
FIRST_PHONE_PATTERN = re.compile(
    r"\+[0-9](?:[ ().-]{0,2}[0-9]){9}(?:[-)]?[0-9]){0,5}(?![0-9])"
)
IPV6_TAIL_PATTERN = re.compile(r"[0-9a-f:]*")
URL_CREDENTIALS_PATTERN = re.compile(r"([^\s:/@]+:[^\s/@]+)@")
HOUSE_AND_STREET_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]? (?:(?:[A-Z]|[0-9]{1,3})[A-Za-z]+\.? ){1,3}$"
)
BARE_IBAN_PATTERN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
NO_COUNTRY_CODE_PATTERN = r"(?<!\+[0-9] )(?<!\+[0-9]{2} )(?<!\+[0-9]{3} )"
# Both formats end in a hyphen and four digits. Only their digit grouping distinguishes them from other numbers.
GROUPED_PHONE_PATTERN = re.compile(
    NO_COUNTRY_CODE_PATTERN
    + r"(?<![\w+.-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}$"
)
GROUPED_SSN_PATTERN = re.compile(r"(?<![\w+.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}$")
LAST_GROUP_PATTERN = re.compile(r"(?!0000)[0-9]{4}(?!\w|[.-][0-9])")
GROUPS_LOOK_BACK = len("(555) 555")

# The separator allowed between a keyword and its value, as in `account no.: 123` or `"token": "abc"`.
LABEL_END_PATTERN = (
    r"(?![a-z0-9])(?:[ _](?:number|no\.?|id))?(?: is| was)?[\"' ]{0,3}[:=#]?[\"' ]{0,3}"
)
LOCAL_PHONE_PATTERN = re.compile(
    LABEL_END_PATTERN + r"(\(?[0-9][ ().0-9-]{5,22}[0-9])(?![a-z0-9])"
)
IBAN_PATTERN = re.compile(
    LABEL_END_PATTERN + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})"
)
ACCOUNT_NUMBER_PATTERN = re.compile(
    LABEL_END_PATTERN + r"([0-9](?:[ -]?[0-9]){7,16})(?![ -]?[0-9]|[a-z])"
)
SSN_PATTERN = re.compile(
    LABEL_END_PATTERN
    + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?![0-9])"
)
ASSIGNED_VALUE_PATTERN = re.compile(
    r"(?:[\"']? {0,3}[:=]| is[: ]|(?<=bearer) ) {0,3}[\"']?([^\s\"',;]{8,})"
)


class ParseResult(NamedTuple):
    start: int
    end: int
    valid: bool


Parser = Callable[[str, int, int, int], ParseResult]


@dataclass(frozen=True)
class PiiKind:
    """A PII type. If ``reads_case`` is set, its parser gets case-preserved text. Anchors are always case-insensitive."""

    name: str
    anchors: tuple[str, ...]
    parse: Parser
    reads_case: bool = False


def _expand_left(text: str, pos: int, floor: int, allowed_chars: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    is_obfuscated = text[start] != "@"
    local_end = start - 1 if is_obfuscated and text[start - 1 : start] == " " else start
    local_start = _expand_left(text, local_end, floor, LOCAL_PART_CHARACTERS)
    domain = (OBFUSCATED_DOMAIN_PATTERN if is_obfuscated else DOMAIN_PATTERN).match(
        text, end
    )
    return (
        ParseResult(local_start, domain.end(), True)
        if domain and local_start < local_end
        else ParseResult(start, end, False)
    )


def _parse_accented_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address with accented letters, which ``_parse_email`` matches partially at best."""
    local_start = _expand_left(text, start, floor, ACCENTED_LOCAL_PART_CHARACTERS)
    domain = ACCENTED_DOMAIN_PATTERN.match(text, end)
    if not domain or local_start == start:
        return ParseResult(start, end, False)
    return ParseResult(
        local_start,
        domain.end(),
        ACCENT_PLACEHOLDER in text[local_start : domain.end()],
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    number = DOTTED_NUMBER_PATTERN.match(text, start)
    octets = [octet.lstrip("0") or "0" for octet in number[0].split(".")]
    if len(octets) < 4:
        return ParseResult(*number.span(), False)
    return ParseResult(
        *number.span(), all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _is_valid_card_number(value: str) -> bool:
    """Return whether the value has a valid card number length and passes the Luhn check."""
    if not 13 <= len(digits := _extract_digits(value)) <= 19:
        return False
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    number = DIGIT_GROUPS_PATTERN.match(text, start)
    return ParseResult(*number.span(), _is_valid_card_number(number[0]))


def _parse_concatenated_card(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    """Parse a card number next to an expiry date or another card, which ``_parse_card`` reads as one longer number."""
    number = CARD_OR_NUMBER_PATTERN.match(text, start)
    adjacent_number = NUMBER_BEFORE.match(text, start) or NUMBER_AFTER.match(
        text, number.end()
    )
    if adjacent_number and _is_valid_card_number(number[0]):
        return ParseResult(*number.span(), True)
    return ParseResult(start, number.end() if number[0].isdigit() else start + 4, False)


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    number = INTERNATIONAL_PHONE_PATTERN.match(text, start)
    return (
        ParseResult(*number.span(), 9 <= len(_extract_digits(number[0])) <= 15)
        if number
        else ParseResult(start, end, False)
    )


def _parse_concatenated_phone(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    """Parse a phone number followed by another number, which ``_parse_phone`` rejects as too long."""
    full_match = INTERNATIONAL_PHONE_PATTERN.match(text, start)
    number = FIRST_PHONE_PATTERN.match(text, start)
    return (
        ParseResult(*number.span(), len(_extract_digits(full_match[0])) > 15)
        if number
        else ParseResult(start, end, False)
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _expand_left(text, start, floor, IPV6_CHARACTERS)
    span_end = IPV6_TAIL_PATTERN.match(text, end).end()
    is_standalone = not ALPHANUMERIC & {
        text[span_start - 1 : span_start],
        text[span_end : span_end + 1],
    }
    # A match with fewer than three groups is more likely a scoped name in source code, such as `a::b`.
    if not is_standalone or sum(map(bool, text[span_start:span_end].split(":"))) < 3:
        return ParseResult(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return ParseResult(span_start, span_end, False)
    return ParseResult(span_start, span_end, True)


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> ParseResult:
    credentials = URL_CREDENTIALS_PATTERN.match(text, end)
    return (
        ParseResult(*credentials.span(1), True)
        if credentials
        else ParseResult(start, end, False)
    )


def _passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the longest prefix of whole groups that passes the mod-97 check, as the match may include a trailing word."""
    if candidate := IBAN_PATTERN.match(text, end):
        span_start, span_end = candidate.span(1)
        for stop in range(span_end, span_start, -1):
            iban = text[span_start:stop].replace(" ", "")
            at_boundary = (
                text[stop - 1] != " " and text[stop : stop + 1] not in ALPHANUMERIC
            )
            if at_boundary and len(iban) >= 15 and _passes_mod_97(iban):
                return ParseResult(span_start, stop, True)
    return ParseResult(start, end, False)


def _parse_bare_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN with no keyword, anchored at its first digit. It must be uppercase and match its country's length."""
    country = text[max(start - 2, 0) : start]
    if country in IBAN_LENGTHS and (
        candidate := BARE_IBAN_PATTERN.match(text, start - 2)
    ):
        positions = [pos for pos in range(*candidate.span()) if text[pos] != " "][
            : IBAN_LENGTHS[country]
        ]
        iban = "".join(text[pos] for pos in positions)
        stop = positions[-1] + 1
        if (
            len(iban) == IBAN_LENGTHS[country]
            and not text[stop : stop + 1].isalnum()
            and _passes_mod_97(iban)
        ):
            return ParseResult(start - 2, stop, True)
    return ParseResult(start, end, False)


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number and capitalized name before a street keyword. Abbreviated keywords must be capitalized too."""
    if text[end : end + 1].isalnum() or text[start:end] in SHORT_STREET_KEYWORDS:
        return ParseResult(start, floor, False)
    address = HOUSE_AND_STREET_PATTERN.search(
        text, max(floor, start - STREET_LOOK_BACK), start + 1
    )
    if address and STOP_WORDS.isdisjoint(address[0].lower().split()):
        return ParseResult(address.start(), end, True)
    return ParseResult(start, floor, False)


def _make_hyphenated_number_parser(prefix_pattern: re.Pattern) -> Parser:
    """Build a parser for numbers that consist of ``prefix_pattern``, a hyphen and four digits."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        suffix = LAST_GROUP_PATTERN.match(text, end)
        prefix = suffix and prefix_pattern.search(
            text, max(start - GROUPS_LOOK_BACK, 0), start
        )
        return (
            ParseResult(prefix.start(), suffix.end(), True)
            if prefix
            else ParseResult(start, end, False)
        )

    return parse


def _make_keyword_parser(
    value: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for the first capture group of ``value``, which must follow a keyword at the start of a word."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = text[start - 1 : start] not in ALPHANUMERIC and value.match(text, end)
        return (
            ParseResult(*match.span(1), is_valid(match[1]))
            if match
            else ParseResult(start, end, False)
        )

    return parse


def _is_phone_length(value: str) -> bool:
    return 7 <= len(_extract_digits(value)) <= 15


def _mixes_letters_and_digits(value: str) -> bool:
    return any(map(str.isalpha, value)) and any(map(str.isdigit, value))


# Words indicating that a number before "road" or "street" is not a house number, as in "2 miles down the road".
STOP_WORDS = frozenset("the an of on in to by at down up per and or".split())
API_KEY_KEYWORDS = ("api_key", "api-key", "api key", "apikey", "access_key")
SECRET_KEYWORDS = ("password", "passwd", "secret", "token", "bearer", *API_KEY_KEYWORDS)
SHORT_STREET_KEYWORDS = (" st.", " ave", " rd", " blvd")
STREET_KEYWORDS = (
    " street",
    " avenue",
    " road",
    " boulevard",
    " lane",
    " drive",
    *SHORT_STREET_KEYWORDS,
)
# IBAN lengths for western European countries, per ISO 13616. Other IBANs are detected only after a keyword.
IBAN_LENGTHS = dict(
    AT=20,
    BE=16,
    CH=21,
    DE=22,
    DK=18,
    ES=24,
    FI=18,
    FR=27,
    GB=22,
    IE=22,
    IT=27,
    LU=20,
    NL=18,
    NO=15,
    PT=25,
    SE=24,
)

BASE_KINDS = (
    PiiKind("email", ("@",), _parse_email),
    PiiKind("ip", tuple(string.digits), _parse_ipv4),
    PiiKind("card", tuple(string.digits), _parse_card),
    PiiKind("phone", ("+",), _parse_phone),
)
KINDS = (
    *BASE_KINDS,
    PiiKind("run_on_card", tuple(string.digits), _parse_concatenated_card),
    PiiKind("run_on_phone", ("+",), _parse_concatenated_phone),
    PiiKind("spelled_email", ("[at]", "(at)", "{at}"), _parse_email),
    PiiKind("accented_email", ("@",), _parse_accented_email),
    PiiKind("ipv6", (":",), _parse_ipv6),
    PiiKind("url_login", ("://",), _parse_url_credentials),
    PiiKind(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(LOCAL_PHONE_PATTERN, _is_phone_length),
    ),
    PiiKind("iban", ("iban",), _parse_iban),
    PiiKind(
        "account", ("account", "acct"), _make_keyword_parser(ACCOUNT_NUMBER_PATTERN)
    ),
    PiiKind("ssn", ("ssn", "social security"), _make_keyword_parser(SSN_PATTERN)),
    PiiKind(
        "secret",
        SECRET_KEYWORDS,
        _make_keyword_parser(ASSIGNED_VALUE_PATTERN, _mixes_letters_and_digits),
    ),
    PiiKind("address", STREET_KEYWORDS, _parse_street_address, reads_case=True),
    PiiKind("bare_iban", tuple(string.digits), _parse_bare_iban, reads_case=True),
    PiiKind(
        "bare_phone", ("-",), _make_hyphenated_number_parser(GROUPED_PHONE_PATTERN)
    ),
    PiiKind("bare_ssn", ("-",), _make_hyphenated_number_parser(GROUPED_SSN_PATTERN)),
)
