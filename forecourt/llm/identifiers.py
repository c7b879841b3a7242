"""Pattern-based detection of PII spans and PII candidates in a single text."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER_HINT = re.compile(r"[0-9@_]|[(\[]at[)\]]")
_WORD = re.compile(r"[^ \t-\r]+")
_WORD_CORE = re.compile(r"(?:[(+](?=[0-9]))?\w(?:.*\w)?", re.DOTALL)
_DIGIT_GROUP = re.compile(r"[(+]?[0-9][0-9()/-]*")
_MIN_CANDIDATE_LENGTH = 6


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding from the @; a left-to-right search is quadratic in word length."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and passes the Luhn check."""
    digits = _digits(text)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each well-formed identifier. Different kinds may overlap."""
    spans = [("email", *span) for span in _find_email_spans(text)]
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def may_contain_identifier(text: str) -> bool:
    """Return False only if the text has no seed spans and no candidate spans."""
    return _IDENTIFIER_HINT.search(text) is not None


def word_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of each word."""
    return [match.span() for match in _WORD.finditer(text)]


def candidate_spans(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the spans of identifier-like `words`, with surrounding punctuation stripped.

    Candidates contain a digit, an underscore or an at sign, including "(at)" and "[at]". Adjacent
    digit groups, as in a local phone number, are merged into one candidate.
    """
    spans, in_digit_group = [], False
    for start, end in words:
        if _IDENTIFIER_HINT.search(text, start, end):
            if (
                in_digit_group
                and spans[-1][1] + 1 == start
                and _DIGIT_GROUP.match(text, start)
            ):
                spans[-1][1] = end
            else:
                spans.append([start, end])
            in_digit_group = _DIGIT_GROUP.fullmatch(text, start, end)
    matches = (_WORD_CORE.search(text, start, end) for start, end in spans)
    return [
        match.span()
        for match in matches
        if match and len(match[0]) >= _MIN_CANDIDATE_LENGTH
    ]
