"""Synthetic labelled sentences for training a detector when no annotated data is available.

All names, numbers and keys are randomly generated, not taken from real people. About half of the sentences
are hard negatives that must not be redacted, such as order numbers, checksums and ordinary dates.
"""

import random
import re
import string
from collections.abc import Iterator

from tickloom.llm.personal_data.spans import (
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Template placeholders that each expand to one random character. Tags such as <word> expand to whole values.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_DATE_TEMPLATES = "<day>/<month>/<year>|<month>/<day>/<year>|<year>-<month>-<day>|<day>.<month>.<year>"
_DIGEST_TEMPLATES = f"{'%' * 18}|{'%' * 32}|{'%' * 40}|{'%' * 64}"

# Each entry is (kind or None for hard negatives, value templates, context prefixes). Prefixes may be empty.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        "<word> at <word> dot com|<word>.<word> [at] <word> [dot] org|<word>(at)<word>.net|<word>## @ <word>.de|"
        "<word>é<word>@<word>ü.fr|<word>.##@<word>#.<word>.com",
        "|email:|write to|contact|reach me on|correo",
    ),
    (
        "ip",
        "2001:db8:%%%%::%%%|fe80::%%%%:%%%%:%%%:%%%%|2%%%:%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%|"
        "1##[.]!#[.]#[.]1##|!#.#.1##[.]#",
        "|IP|host|client address|login from",
    ),
    (
        "card",
        "37## ###### ####<luhn>|34##-######-####<luhn>|36## ###### ###<luhn>",
        "|card|Amex|charge it to|carte",
    ),
    (
        "card",
        "37############<luhn>|4###########<luhn>|5###.####.####.###<luhn>",
        "card number|credit card:|Visa|Karte",
    ),
    (
        "phone",
        "(!##) !##-####|!##-!##-####|!##.!##.####|0! ## ## ## ##|+! (!##) !##-####",
        "|call|phone:|tel.|fax",
    ),
    (
        "phone",
        "!##-####|0!## ######|0!#/#######|!## !## ####|!#########",
        "call me on|phone|mobile:|Telefon|dial|tél.",
    ),
    ("national_id", "###-##-####", "|SSN|social security number"),
    ("national_id", "#########|### ## ####", "SSN:|social security no.|tax id"),
    (
        "iban",
        "DE00 #### #### #### #### ##|FR00#######################|GB00 ^^^^ #### #### #### ##",
        "|IBAN|transfer to",
    ),
    (
        "birth_date",
        _DATE_TEMPLATES,
        "born on|date of birth:|DOB|birthday|geboren am|née le|nacido el",
    ),
    (
        "secret",
        f"AKIA{'^' * 15}!|AKIA!{'^' * 15}|ghp_#{'*' * 35}|sk_live_#{'*' * 23}|AIza#{'*' * 34}",
        "|key|use",
    ),
    (
        "secret",
        f"{_DIGEST_TEMPLATES}|#{'*' * 23}|<word>##<word>",
        'password=|passwd:|api_key = "|secret =|token:|auth_token="',
    ),
    (None, _DIGEST_TEMPLATES, '|commit|sha256:|checksum =|md5|digest="|revision'),
    (None, _DATE_TEMPLATES, "|published|updated:|due on|meeting on|since|am|le"),
    (
        None,
        "!######|!########|!#########|!##-####|##############|####-######|^^## #### ####",
        "|order|invoice no.|ref:",
    ),
    (
        None,
        "!##-!##-####|###-##-####|(!##) !##-####",
        "order|part|serial number|ticket|tracking id|model",
    ),
    (None, "978-#-###-#####-#|978##########|#-###-#####-#", "|ISBN|ISBN:"),
    (
        None,
        "! ### ### people|!# ### ### EUR|!.###.### units|!## ### ### bytes|!#.######",
        "|total|about|price:",
    ),
    (
        None,
        "<year>-<year>|<year> <year> <year>|## ## # ### ## #|!##-!### (<year>)|#.# #.# #.# #.#",
        "|pages|scores:",
    ),
    (
        None,
        "!##.!##.9##.#|1#:##:##|%%:%%:%%:%%:%%:%%|#.##.####.###",
        "|version|build|at|MAC",
    ),
    (
        None,
        "<word>_<word>_<year>_<word>|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%|<word>/<word>/v#/<word>",
        "|file|see|id =",
    ),
    (
        None,
        "<word><word>|<word>-<word>|//<word>.org/<word>",
        'note:|name =|title:|mode="|https:',
    ),
    (
        None,
        "<word> at the dot <word><word>|<word> @ #.##|<word>@#.#.#",
        "|look|install",
    ),
)
_COMMON_WORDS = "the and is my for please with from our new here it was de la und der que en".split()


def generate_labelled_sentences(
    count: int = 4000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic sentences, each with its personal data spans."""
    rng = random.Random(seed)
    for i in range(count):
        kind, templates, prefixes = _EXAMPLE_TEMPLATES[i % len(_EXAMPLE_TEMPLATES)]
        prefix = rng.choice(prefixes.split("|"))
        value = _fill_template(rng.choice(templates.split("|")), rng)
        if kind == "iban":
            value = f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        left_context = " ".join(filter(None, [*_generate_filler_words(rng), prefix]))
        left_context += (
            ""
            if not left_context or prefix.endswith('"') or re.search(r"\w=$", prefix)
            else " "
        )
        right_context = " ".join(
            [
                '"' if prefix.endswith('"') else rng.choice(["", "", ".", ","]),
                *_generate_filler_words(rng),
            ]
        )
        yield left_context + value + right_context, (
            [Span(kind, len(left_context), len(left_context) + len(value))]
            if kind
            else []
        )


def _fill_template(template: str, rng: random.Random) -> str:
    tag_generators = {
        "<word>": lambda: _generate_word(rng),
        "<year>": lambda: str(rng.randint(1940, 2025)),
        "<month>": lambda: f"{rng.randint(1, 12):02}",
        "<day>": lambda: f"{rng.randint(1, 28):02}",
    }
    value = "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)
    value = re.sub(
        "|".join(tag_generators), lambda match: tag_generators[match[0]](), value
    )
    candidates = (value.replace("<luhn>", digit) for digit in string.digits)
    return next(
        candidate
        for candidate in candidates
        if candidate == value or passes_luhn(extract_digits(candidate))
    )


def _generate_filler_words(rng: random.Random) -> list[str]:
    return [
        rng.choice([rng.choice(_COMMON_WORDS), _generate_word(rng)])
        for _ in range(rng.randrange(9))
    ]


def _generate_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstv") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
