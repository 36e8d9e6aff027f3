"""Candidate span generation and feature extraction for PII detection."""

from collections.abc import Iterator

import regex

from emberlake.llm.pii.strict import PII_KINDS, Span, is_octet, passes_luhn

# Every candidate or strict span contains a match, so texts without one can be skipped.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[\[(]at[\])]| at [\pL\pN_-]+(\.[\pL\pN]| ?[\[(]dot| dot )"
)

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.|\[\.\]| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}\w[\w-]*+){{1,8}}",
    ),
    ("ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}"),
    ("ip", r"(?i)(?<![\w:])(?=[a-f:]{0,20}[0-9])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}"),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ("secret", r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+"),
)
_COMPILED_PATTERNS = [
    (kind, regex.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]
_DIGIT_GROUP = regex.compile(r"\(?\+?([0-9]+)")
_DIGITS = regex.compile(r"[0-9]+")
_SEPARATORS = {"", " ", "-", ".", "/", ")", ") ", ")-", " - "}
_MAX_DIGIT_GROUPS = 7
_DIGIT_COUNTS = {
    "card": range(12, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_WORD = regex.compile(r"\p{L}+")
_NUMBER_BEFORE = regex.compile(r"(?r)[0-9][ ().:/-]{0,3}\Z")
_NUMBER_AFTER = regex.compile(r"[ ().:/-]{0,3}[0-9]")
_DATE = regex.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d\b|\b\d\d?([./-])\d\d?\2(?:19|20)\d\d"
)
# Context keywords that precede each kind of PII, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": ("email", "mail", "contact", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "serveur", "servidor"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer", "ausweis", "insee", "dni"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "secret",
        "password",
        "bearer",
        "passwort",
        "clé",
        "clave",
    ),
}
# Context keywords that precede non-PII numbers and codes.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "ean",
        "sku",
        "item",
        "ref",
        "version",
    ),
    *(
        "build",
        "commit",
        "sha",
        "checksum",
        "uuid",
        "timestamp",
        "total",
        "price",
        "count",
    ),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)
# Extensions that distinguish file names from email domains.
_FILE_EXTENSIONS = ("png", "jpg", "gif", "svg", "js", "css", "html", "py", "txt", "pdf")


def find_candidates(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans in linear time."""
    for kind, pattern in _COMPILED_PATTERNS:
        for match in pattern.finditer(text):
            yield Span(kind, *match.span())
    yield from _find_numeric_candidates(text)


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each run of adjacent digit groups once per PII kind that allows its digit count."""
    run: list[regex.Match] = []
    for group in _DIGIT_GROUP.finditer(text):
        is_adjacent = run and text[run[-1].end() : group.start()] in _SEPARATORS
        run = [*run[1 - _MAX_DIGIT_GROUPS :], group] if is_adjacent else [group]
        num_digits = 0
        for start_group in reversed(run):
            num_digits += len(start_group[1])
            for kind, valid_counts in _DIGIT_COUNTS.items():
                if num_digits in valid_counts:
                    yield Span(kind, start_group.start(), group.end())


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: one-hot kind, format features and context features."""
    kind_one_hot = [span.kind == kind for kind in PII_KINDS]
    return [
        *kind_one_hot,
        *_format_features(text[span.start : span.end]),
        *_context_features(text, span),
    ]


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 when the check digits are valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _format_features(value: str) -> list[float]:
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    lengths = [len(group) for group in groups]
    may_be_iban = (
        len(value) <= 45 and value.isascii() and value.replace(" ", "").isalnum()
    )
    return [
        len(value),
        len(digits),
        sum(map(str.isalpha, value)),
        sum(map(str.isupper, value)),
        len(set(value)),
        len(groups),
        lengths[0],
        lengths[-1],
        min(lengths),
        max(lengths),
        *map(value.count, (" ", ".", "-", "/", ":", "_", "@", "[", "(", "dot")),
        value.count("(") - value.count(")"),
        value.startswith("+"),
        int(digits[:2] or 0),
        len(digits) <= 19 and passes_luhn(digits),
        all(map(is_octet, groups)),
        may_be_iban and iban_remainder(value) == 1,
        bool(_DATE.search(value)),
        value.rpartition(".")[2].lower() in _FILE_EXTENSIONS,
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    words = set(_WORD.findall(before.lower())[-_CONTEXT_WORDS:])
    left = _NUMBER_BEFORE.search(before)
    right = _NUMBER_AFTER.match(after)
    return [
        not words.isdisjoint(PII_KEYWORDS[span.kind]),
        not words.isdisjoint(NON_PII_KEYWORDS),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before[-1:] in ("-", "/", "."),
        after[:1] in ("-", "/"),
        before.rstrip(" \"'").endswith(("=", ":")),
        # 0 = no adjacent number, 1 = separated by spaces at most, 2 = joined by punctuation.
        *(
            0 if not match else 1 if match[0].strip().isdigit() else 2
            for match in (left, right)
        ),
    ]
