"""Rule-based PII matching, candidate span generation, and feature extraction."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
BASE_KINDS = KINDS[:4]
# A text that does not match this prefilter cannot match any pattern below.
PREFILTER_PATTERN = r"[0-9@:=]|(?i:[ \[({]dot[ \])}]|[\[({]at[\])}]| at [^ .]+\.[^ ])"
CONTEXT_CHARS = 40

# (*SKIP) avoids retrying from inside a run that already failed; it does not change the matches.
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9]++)++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
# High-recall patterns, one or more per kind. Matches may overlap, and many are false positives.
CANDIDATE_PATTERNS = (
    ("email", rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+"),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    (
        "card",
        r"(?<![0-9])[0-9]{4}([ ._-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    (
        "phone",
        r"(?<![\w+])\+?\(?[0-9]{1,5}\)?(?:[ ./-]\(?[0-9]{2,8}\)?){1,5}(?<=[0-9])(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    ("phone", r"(?<![\w+])[0-9]{7,12}(?!\w)"),
    ("national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}"),
    ("secret", r"""[:=] ?["']?\K[^\s"':=]{6,}+"""),
)

# Context keywords before a span that indicate a specific PII kind, or that it is not PII.
CUES = {
    "email": "contact e-mail email kontakt mail mailto reach write",
    "ip": "addr address client host ip ipv6 login server",
    "card": "amex card carte cc credit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone whatsapp",
    "national_id": "security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "secret": "apikey auth bearer credential key passwd password pwd secret token",
}
NON_PII_CUES = (
    "build checksum commit date digest invoice isbn item md5 order part population price "
    "release revision serial sha256 sku ticket time timestamp total tracking version"
)
COMMON_DOMAINS = "co com de edu es eu fr gov info io net org ru uk"

_BASE_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in BASE_PATTERNS.items()
}
_CANDIDATE_REGEXES = [
    (kind, regex.compile(pattern)) for kind, pattern in CANDIDATE_PATTERNS
]
_CUE_SETS = {kind: set(words.split()) for kind, words in CUES.items()}
_HARMLESS = set(NON_PII_CUES.split())
_DOMAINS = set(COMMON_DOMAINS.split())
_WORD = regex.compile(r"[^\W_]+")
_DIGIT = regex.compile("[0-9]")


class Span(NamedTuple):
    """A text span with code point offsets (`end` is exclusive). `base` marks rule-based matches."""

    kind: str
    start: int
    end: int
    base: bool = False
    probability: float = 1.0


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation."""
    return [
        Span(kind, *match.span(), base=True)
        for kind, pattern in _BASE_REGEXES.items()
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    candidates = (
        Span(kind, *m.span())
        for kind, pattern in _CANDIDATE_REGEXES
        for m in pattern.finditer(text)
    )
    return list(dict.fromkeys(candidates))


def is_valid(kind: str, value: str) -> bool:
    """Check a value against the range, length or checksum rules for its kind, if any."""
    digits = _DIGIT.findall(value)
    match kind:
        case "ip":
            parts = [part.lstrip("0") for part in regex.findall("[0-9]+", value)]
            return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
        case "card":
            return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value) == 1
    return True


def luhn_remainder(digits: list[str] | str) -> int:
    terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector: format features followed by context features."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start].rjust(2)
    after = text[span.end : span.end + 2].ljust(2)
    tokens = _WORD.findall(value.lower()) or [""]
    char_counts = Counter(value)
    preceding_words = _WORD.findall(before.rpartition("\n")[2].lower())[::-1]

    def count_chars(predicate: Callable[[str], bool]) -> int:
        return sum(count for char, count in char_counts.items() if predicate(char))

    def distance_to_cue(cues: set[str]) -> int:
        return next(
            (index for index, word in enumerate(preceding_words) if word in cues),
            CONTEXT_CHARS,
        )

    return [
        *(span.kind == kind for kind in KINDS),
        is_valid(span.kind, value),
        len(value),
        count_chars(str.isdigit),
        count_chars(str.isdigit) / len(value),
        count_chars(str.isupper) / len(value),
        count_chars("0123456789abcdefABCDEF".__contains__) / len(value),
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in char_counts.values()
        ),
        *(char_counts[char] for char in " .-:/@+([_"),
        len(tokens),
        len(tokens[0]),
        len(tokens[-1]),
        max(map(len, tokens)),
        value.startswith("0"),
        "dot" in tokens,
        tokens[-1] in _DOMAINS,
        before[-1].isalnum() or after[0].isalnum(),
        before[-1] in ".,-/"
        and before[-2].isalnum()
        or after[0] in ".,-/"
        and after[1].isalnum(),
        before[-1] in "\"'",
        before.rstrip(" \"'").endswith(("=", ":")),
        distance_to_cue(_CUE_SETS[span.kind]),
        distance_to_cue(_HARMLESS),
    ]
