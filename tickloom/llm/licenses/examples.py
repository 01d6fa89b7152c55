"""Synthetic labelled paragraphs for training a classifier when no annotated data is available."""

import random
from collections.abc import Iterator

from tickloom.llm.licenses.classifier import NONE, UNKNOWN, grams
from tickloom.llm.licenses.templates import LICENSE_NAMES, TEMPLATES, LICENSE_EXCERPTS

# Generic statements that can cite any license.
_STATEMENT_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "This work is licensed under a {}",
    "This work is licensed under the {}",
    "Released under the {}",
    "The text is available under the {}",
    "Distributed under the terms of the {}",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "This Source Code Form is subject to the terms of the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}",
    "You should have received a copy of the {} along with this program",
    "SPDX-License-Identifier: {}",
)
_VERSION_SUFFIXES = (
    "||| 1.0| 2.0| 3.0| 4.0| 4.0 International|, version 2|, version 3| or later".split(
        "|"
    )
)
# Licenses outside the known families. Placeholders are filled with a random name.
_UNKNOWN_LICENSE_NAMES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "GNU Free Documentation License",
    "Open Database License",
    "{} License",
    "{} Public License",
    "{} Community License",
)
# Hard negatives: sentences that use license vocabulary without declaring a license.
_NEGATIVE_SENTENCES = (
    "She studied physics at MIT and later taught there",
    "Er kam mit dem Zug und fuhr mit dem Rad zurück",
    "He lost his driving license last year",
    "The bar is licensed to sell wine until midnight",
    "The Apache web server was restarted after the update",
    "A gnu is a large antelope",
    "The library is open to the general public",
    "Version 2.0 of the software was released in spring",
    "The prisoner was released under strict conditions",
    "All seats are reserved and human rights were discussed",
    "Please cc me by Friday and send a copy of the file",
    "The Commons debated a creative reform of copyright law",
    "You need permission to use the source of this river",
    "The program is free of charge for any person under twelve",
    "This work is part of a public project in the domain of health",
    "Food was distributed under the terms of the agreement",
    "The code runs on BSD and GNU systems, see the documentation",
)


def generate_labelled_paragraphs(
    per_class: int = 150, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``(paragraph, label)`` pairs, oversampling the ``UNKNOWN`` and ``NONE`` classes."""
    rng = random.Random(seed)
    fragments = _get_name_fragments()
    for label in [*LICENSE_NAMES, *[UNKNOWN] * 2, *[NONE] * 10] * per_class:
        main_sentence = (
            _sample_distractors(fragments, rng)
            if label == NONE
            else _generate_statement(label, rng)
        )
        sentences = [
            main_sentence,
            *rng.sample(_NEGATIVE_SENTENCES, rng.choice([0, 0, 0, 1, 2])),
        ]
        if rng.random() < 0.25:
            sentences.append(
                f"Copyright (c) {rng.randint(1990, 2025)} {_generate_name(rng)}"
            )
            if label != NONE and rng.random() < 0.5:
                sentences.append("All rights reserved")
        rng.shuffle(sentences)
        yield ". ".join(sentences) + ".", label


def _get_name_fragments() -> list[str]:
    """Return n-grams from license names and statement templates that cover too little of any name to identify it."""
    ngram_sets = [
        grams(name) for family_names in LICENSE_NAMES.values() for name in family_names
    ]
    candidates = sorted(set().union(*ngram_sets, *map(grams, _STATEMENT_TEMPLATES)))
    return [
        ngram
        for ngram in candidates
        if not any(
            2 * len(grams(ngram) & name_ngrams) > len(name_ngrams)
            for name_ngrams in ngram_sets
        )
    ]


def _sample_distractors(fragments: list[str], rng: random.Random) -> str:
    return " ".join(
        f"{fragment} {_generate_name(rng)}"
        for fragment in rng.sample(fragments, rng.randint(0, 3))
    )


def _generate_statement(label: str, rng: random.Random) -> str:
    if label in LICENSE_EXCERPTS and rng.random() < len(LICENSE_EXCERPTS[label]) / len(
        TEMPLATES[label]
    ):
        words = rng.choice(LICENSE_EXCERPTS[label]).split()
        return " ".join(
            word for word in words if len(words) < 10 or rng.random() < 0.92
        )
    name = rng.choice(LICENSE_NAMES.get(label, _UNKNOWN_LICENSE_NAMES)).format(
        _generate_name(rng)
    )
    return rng.choice(
        _STATEMENT_TEMPLATES if label == UNKNOWN else (*_STATEMENT_TEMPLATES, "{}")
    ).format(name + rng.choice(_VERSION_SUFFIXES))


def _generate_name(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
    ).title()
