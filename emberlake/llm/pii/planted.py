"""Synthetic PII training examples for an unannotated corpus.

Random values in PII formats, along with similar-looking non-PII values (hard negatives), are
inserted between words sampled from the corpus. None of the values comes from real personal data.
"""

import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from emberlake.llm.frames import stratified_sample
from emberlake.llm.pii.candidates import PII_KEYWORDS, NON_PII_KEYWORDS, iban_remainder
from emberlake.llm.pii.strict import Span, extract_digits, passes_luhn

CONTEXT_DOCUMENTS = 200
_WORDS_PER_DOCUMENT = 50

# Each template placeholder expands to a random character; W expands to a word from the corpus.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "H": "0123456789abcdef",
    "U": string.ascii_uppercase + string.digits,
    "X": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context.
_PII_TEMPLATES = {
    "email": (
        *(
            "W@W.com",
            "W.W##@W.W.org",
            "W @ W.net",
            "W[at]W[dot]com",
            "W [at] W [dot] org",
        ),
        *(
            "W(at)W.de",
            "W (at) W (dot) fr",
            "W.W at W dot com",
            "W## at W dot W dot es",
        ),
    ),
    "ip": (
        *("1##.##.#.1##", "N#.1##.1##.##", "1##[.]##[.]1##[.]#", "N#.##.##[.]1##"),
        *(
            "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
            "2HHH:HHH::HHHH:H",
            "fe80::HHHH:HHHH:HHH",
        ),
    ),
    "card": (
        *(
            "################",
            "N###############",
            "#### #### #### ####",
            "####-####-####-####",
        ),
        *("N###.####.####.####", "3### ###### #####"),
    ),
    "phone": (
        *(
            "+1 (###) N##-####",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-8##-N##-####",
        ),
        *("+N# ## #### ####", "+N# N ## ## ## ##", "+N##########", "0N ## ## ## ##"),
        *("0N## #######", "0N#/########", "00N# ### ### ###"),
    ),
    "national_id": ("N##-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "ES00 #### #### ####",
    ),
    "secret": ("AKIA" + "U" * 16, "ghp_" + "X" * 36, "sk_live_" + "X" * 24),
}
# Formats that are PII only when preceded by a PII keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("W at W.com",),
    "phone": ("N#########", "N## ### ###", "N##-####"),
    "national_id": ("N########", "N## ## ####"),
    "secret": ("H" * 32, "H" * 40, "H" * 64, "U" * 20, "U" * 40, "X" * 22, "X" * 43),
}
# Hard negatives such as dates, times, amounts, versions, catalog numbers and paths.
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "20##-0#-2# 1#:3#:0#",
        "1#.0#.19##",
        "0#/1#/20##",
        "1#:3#:0#",
        "19##-20##",
    ),
    *(
        "N ### ###",
        "N#.###.###",
        "N.###.###.###",
        "N######.##",
        "0.##########",
        "N#.######",
    ),
    *(
        "N######",
        "N#######",
        "16########",
        "16###########",
        "978-#-###-#####-#",
        "978##########",
    ),
    *(
        "## ## ### # ## ####",
        "### ## ## ###",
        "19## 19## 20## 20##",
        "#.## #.## #.## #.##",
    ),
    *(
        "N.#.####.###",
        "W@N.#.##",
        "W@2x.png",
        "W at W.html",
        "W/W/20##/0#/W-W-W",
        "W_W_W_W_v#",
    ),
    *(
        "HHHHHHHH-HHHH-4HHH-aHHH-HHHHHHHHHHHH",
        "W-######-##",
        "#" * 24,
        "N#.#### -N#.####",
    ),
)
_PREFIX_TEMPLATES = ("{} ", "{}: ", "{} no. ", '{} = "', "{}=", "{} is ")
_SUFFIXES = (" ", " ", " ", ". ", ", ", "\n", '" ', "! ")


def sample_context_words(
    docs: DataFrame, max_documents: int = CONTEXT_DOCUMENTS
) -> list[str]:
    """Sample up to 50 context words from each of at most `max_documents` documents."""
    sample = stratified_sample(
        docs.selectExpr("doc_id", "0 AS stratum", "text"), max_documents
    )
    words = array_distinct(regexp_extract_all("text", lit(r"\p{L}{2,12}"), 0))
    shuffled = array_sort(
        transform(words, lambda word: struct(F.hash(word, "draw"), word))
    )
    rows = sample.select(inline(F.slice(shuffled, 1, _WORDS_PER_DOCUMENT))).collect()
    return sorted(word for _, word in rows)


def generate_synthetic_examples(
    words: list[str], seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield an infinite, deterministic sequence of short texts with their PII spans."""
    generator = _ExampleGenerator(words or ["word"], Random(seed))
    while True:
        yield generator.example()


class _ExampleGenerator:
    def __init__(self, words: list[str], rng: Random):
        self._words, self._random = words, rng

    def example(self) -> tuple[str, list[Span]]:
        """Return a text of one or more space-separated values among filler words, and its spans."""
        text, spans = self._filler(), []
        for i in range(self._random.choice((1, 1, 1, 2, 3))):
            kind, keywords, value = self._value()
            text += " " * (i > 0)
            if keywords:
                text += self._random.choice(_PREFIX_TEMPLATES).format(
                    self._random.choice(keywords)
                )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
        return (text + self._random.choice(_SUFFIXES) + self._filler()).rstrip(), spans

    def _filler(self) -> str:
        words = self._random.choices(self._words, k=self._random.randrange(5))
        return "".join(f"{word} " for word in words)

    def _value(self) -> tuple[str | None, tuple[str, ...], str]:
        """Return a random (kind, possible prefix keywords, value); kind is None for non-PII."""
        rng, case = self._random, self._random.random()
        use_keyword = rng.random() < 0.4
        if case < 0.45:
            (kind,) = rng.choices(
                list(_PII_TEMPLATES), [2 + len(t) for t in _PII_TEMPLATES.values()]
            )
            value = self._with_check_digits(
                kind, self._filled(rng.choice(_PII_TEMPLATES[kind]))
            )
            return kind, PII_KEYWORDS[kind] if use_keyword else (), value
        if case < 0.7:
            kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
            value = self._filled(rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
            if rng.random() < 0.5:
                return kind, PII_KEYWORDS[kind], value
            return None, NON_PII_KEYWORDS if use_keyword else (), value
        if case < 0.74:
            return (
                None,
                NON_PII_KEYWORDS,
                self._filled("#" * rng.choice((12, 14, 16, 16, 18))),
            )
        return (
            None,
            NON_PII_KEYWORDS if use_keyword else (),
            self._filled(rng.choice(_NON_PII_TEMPLATES)),
        )

    def _filled(self, template: str) -> str:
        choices = {**_PLACEHOLDER_ALPHABETS, "W": self._words}
        return "".join(
            self._random.choice(choices.get(char, char)) for char in template
        )

    def _with_check_digits(self, kind: str, value: str) -> str:
        """Set valid IBAN or card check digits. Some cards are skipped, as typos still leak PII."""
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "card" and self._random.random() < 0.7:
            candidates = (value[:-1] + digit for digit in string.digits)
            return next(
                card for card in candidates if passes_luhn(extract_digits(card))
            )
        return value
