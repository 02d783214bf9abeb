"""Templates for common license notices, and synthetic training data generated from them."""

import random

UNKNOWN = "unknown"

# License names as they appear in notices, by family.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "Apache": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "CC-BY": ("a Creative Commons Attribution 4.0 International License", "CC BY 4.0"),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": ("the Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0"),
    "GPL": ("the GNU General Public License", "the GNU GPL"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "MIT": ("the MIT License",),
    "MPL": ("the Mozilla Public License", "the MPL 2.0"),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# Phrases that precede the license name in a notice.
GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
    "Text is available under",
)

# Excerpts from license texts, standard headers and SPDX tags.
LICENSE_PASSAGES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
        "SPDX-License-Identifier: Apache",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this"
        " program.",
        "SPDX-License-Identifier: GPL",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the"
        " publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Sentences that share vocabulary with license notices but match no supported family.
HARD_NEGATIVES = (
    "The driving license was suspended under the new traffic law.",
    "The album was released under the name of another band.",
    "The prisoner was released under the terms of the agreement.",
    "The bank is licensed under the Banking Act and open to the general public.",
    "This work is licensed under terms that are still being negotiated.",
    "Licensed under the Eclipse Public License.",
    "Released under the zlib License.",
    "SPDX-License-Identifier: Artistic",
    "Researchers at MIT released a study of software licenses.",
    "Wir fahren mit dem Zug und mit the Beatles im Ohr.",
    "The Apache helicopter landed, and version 2.0 of the Apache web server came out.",
    "The gnu is an antelope, and GNU tools are popular with the Mozilla developers.",
    "Creative students of the House of Commons got attribution for their international work.",
    "All seats are reserved, and all rights of passengers apply.",
    "Human rights are not reserved for citizens.",
    "Please cc the team by Friday and send a copy of the file without modification.",
    "The public library offers free software courses and a domain name free of charge.",
    "Permission was granted to the publisher to use the source of the documentation.",
    "BSD is an operating system that is distributed in source and binary forms.",
    "Copyright 2020 the authors. See the license file.",
)


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for every notice template."""
    grants = [
        (family, f"{phrase} {name}.")
        for family, names in LICENSE_NAMES.items()
        for name in names
        for phrase in GRANT_PHRASES
    ]
    return grants + [
        (family, text) for family, texts in LICENSE_PASSAGES.items() for text in texts
    ]


def generate_training_paragraphs(
    per_family: int = 160, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(family, text)`` training examples: augmented notices and hard negatives.

    Augmentation may drop a word, append a version, prepend "All rights reserved" (which the grant
    overrides), or add unrelated sentences. Random words from notices are labeled ``unknown``.
    """
    rng = random.Random(seed)
    notices = templates()
    vocabulary = [word for _, text in notices for word in text.split()]

    def sample_notice(family: str) -> str:
        words = rng.choice([text for label, text in notices if label == family]).split()
        if len(words) > 12 and rng.random() < 0.5:
            del words[rng.randrange(len(words) // 2)]
        prefix = rng.choice(
            [
                "",
                "",
                "Copyright 2021 the authors. All rights reserved.",
                sample_negative(),
            ]
        )
        suffix = rng.choice(["", "", f"version {rng.randint(1, 4)}", sample_negative()])
        return " ".join([prefix, *words, suffix])

    def sample_negative() -> str:
        if rng.random() < 0.6:
            return rng.choice(HARD_NEGATIVES)
        return " and ".join(rng.choices(vocabulary, k=rng.randint(1, 4)))

    families = sorted({family for family, _ in notices})
    positives = [
        (family, sample_notice(family))
        for family in families
        for _ in range(per_family)
    ]
    negatives = (
        " ".join(sample_negative() for _ in range(rng.randint(1, 3)))
        for _ in range(6 * per_family)
    )
    return positives + [(UNKNOWN, text) for text in negatives]
