"""Public license notice templates and augmented training examples for the license classifier."""

import random
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN = "unknown"

# Per license family: its aliases, and sentences from its standard notice or license text.
LICENSE_NAMES = {
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
        "Apache-2.0",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
        "the BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ),
    "ISC": ("the ISC License", "ISC"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
    ),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "EPL": ("the Eclipse Public License 2.0", "the Eclipse Public License", "EPL-2.0"),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "a Creative Commons Attribution License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "public-domain": (
        "the CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0",
        "the Unlicense",
    ),
}
STANDARD_SENTENCES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Format strings for notices; the placeholder is the license name.
NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Licenses outside the known families, and synthetic hard negatives that resemble notices.
OTHER_LICENSES = (
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Open Government Licence",
    "the SIL Open Font License",
    "the European Union Public Licence",
    "the zlib License",
    "the GNU Free Documentation License",
    "the {word} License",
    "the {word} Public License, version 3",
    "{word} 2.0",
)
HARD_NEGATIVES = (
    "She renewed her driving license in the public library.",
    "A fishing license is required under the state law.",
    "The bar under the bridge has lost the license.",
    "He is licensed to practise law and studied at MIT.",
    "The general public has the right to a copy of the report.",
    "The film was released under a new title in version 2.0.",
    "All seats are reserved, and human rights are for all.",
    "The Apache helicopter is distributed in two forms.",
    "This work is available in the commons room, free of charge.",
    "This program runs on BSD and GNU systems without modification.",
    "The terms of the project are governed by a creative committee.",
)


def standard_templates() -> dict[str, list[str]]:
    """Return all known notice templates, keyed by license family."""
    templates = {
        family: [fmt.format(name) for name in names for fmt in NOTICE_FORMATS]
        for family, names in LICENSE_NAMES.items()
    }
    for family, sentences in STANDARD_SENTENCES.items():
        templates.setdefault(family, []).extend(sentences)
    return templates


def _augment_text(
    text: str, label: str | None, prose: Sequence[str], rng: random.Random
) -> str:
    """Randomly augment a text by replacing a word, prepending a copyright line, or adding surrounding prose."""
    words = text.split()
    if len(words) > 12 and rng.random() < 0.3:
        words[rng.randrange(8)] = "something"
    if rng.random() < 0.3:
        rights_reserved = (
            " All rights reserved." if label and rng.random() < 0.6 else ""
        )
        words.insert(
            0, f"Copyright (c) {rng.randrange(1990, 2030)} Somebody.{rights_reserved}"
        )
    for position in (0, len(words) + 1):
        if rng.random() < 0.2:
            words.insert(position, rng.choice(prose))
    return " ".join(words)


def generate_training_examples(
    templates: Mapping[str, Sequence[str]],
    prose: Sequence[str],
    per_class: int,
    seed: int,
) -> Iterator[tuple[str, str | None]]:
    """Yield at least ``per_class`` examples for each family, for unknown licenses, and for non-notices (label None)."""
    rng = random.Random(seed)
    unknown_notices = [
        fmt.format(name.format(word="Somename"))
        for name in OTHER_LICENSES
        for fmt in NOTICE_FORMATS
    ]
    # Negatives built from randomly sampled notice words teach the model to rely on phrases, not individual words.
    words = " ".join(text for texts in templates.values() for text in texts).split()
    alpha_words = [word for word in words if word.rstrip(".,").isalpha()]
    random_negatives = [
        " something ".join(rng.choices(alpha_words, k=rng.randint(1, 8)))
        for _ in range(per_class)
    ]
    for label, texts in {
        **templates,
        UNKNOWN: unknown_notices,
        None: [*HARD_NEGATIVES * 10, *random_negatives],
    }.items():
        for i in range(max(per_class, 2 * len(texts))):
            text = texts[i % len(texts)]
            yield (
                text
                if i < len(texts)
                else _augment_text(text, label, prose or [""], rng)
            ), label
