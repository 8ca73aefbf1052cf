"""Licence families, their notice templates, and synthetic training data generated from them."""

import random
import string
from typing import NamedTuple

UNKNOWN_FAMILY = "unknown"
PROPRIETARY_FAMILY = "proprietary"


class LicenceFamily(NamedTuple):
    terms: str
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Ordered from least to most restrictive. Each entry holds the category of its terms, the names
# used in notices, and distinctive passages from the licence text.
FAMILIES = {
    "public-domain": LicenceFamily(
        "permissive",
        ("CC0", "CC0 1.0 Universal", "the Unlicense", "Creative Commons Zero"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "mit": LicenceFamily(
        "permissive",
        ("MIT", "the MIT License", "the Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "bsd": LicenceFamily(
        "permissive",
        ("BSD-3-Clause", "BSD-2-Clause", "the BSD License", "a BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "apache": LicenceFamily(
        "permissive",
        ("Apache-2.0", "the Apache License", "the Apache License, Version 2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "cc-by": LicenceFamily(
        "permissive",
        (
            "CC BY",
            "CC BY 4.0",
            "a Creative Commons Attribution 4.0 International License",
        ),
    ),
    "mpl": LicenceFamily(
        "copyleft",
        ("MPL-2.0", "the Mozilla Public License", "the Mozilla Public License, v. 2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "lgpl": LicenceFamily(
        "copyleft",
        ("LGPL-2.1", "LGPLv3", "the GNU LGPL", "the GNU Lesser General Public License"),
    ),
    "cc-by-sa": LicenceFamily(
        "copyleft",
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "the Creative Commons Attribution-ShareAlike License",
        ),
    ),
    "gpl": LicenceFamily(
        "copyleft",
        (
            "GPL-3.0-or-later",
            "GPLv2",
            "GPLv3",
            "the GNU GPL",
            "the GNU General Public License",
            "the GNU General Public License, version 3",
        ),
    ),
    "agpl": LicenceFamily(
        "copyleft",
        ("AGPL-3.0", "AGPLv3", "the GNU AGPL", "the GNU Affero General Public License"),
    ),
    "cc-by-nd": LicenceFamily(
        "restricted",
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives License",
        ),
    ),
    "cc-by-nc": LicenceFamily(
        "restricted",
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
            "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        ),
    ),
    PROPRIETARY_FAMILY: LicenceFamily(
        "restricted",
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}


def _gnu_identifiers(name: str, *versions: str) -> tuple[str, ...]:
    return tuple(
        f"{name}-{v}{suffix}" for v in versions for suffix in ("", "-only", "-or-later")
    )


# Common SPDX identifiers for each family, and the tag formats they appear in.
_SPDX_IDENTIFIERS = {
    "public-domain": ("CC0-1.0", "Unlicense"),
    "mit": ("MIT", "MIT-0"),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "apache": ("Apache-2.0",),
    "mpl": ("MPL-1.1", "MPL-2.0"),
    "lgpl": _gnu_identifiers("LGPL", "2.0", "2.1", "3.0"),
    "gpl": _gnu_identifiers("GPL", "2.0", "3.0"),
    "agpl": _gnu_identifiers("AGPL", "3.0"),
    **{
        key: (f"{key.upper()}-3.0", f"{key.upper()}-4.0")
        for key in FAMILIES
        if "cc-by" in key
    },
}
_TAG_TEMPLATES = ("SPDX-License-Identifier: {}", "License: {}")

# Common notice wordings, with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {} "
    "as published by the Free Software Foundation",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Hard negatives: these share words with notices but grant no licence. {} is a licence name.
_MENTION_TEMPLATES = (
    "We discussed {} at the meeting.",
    "What is the difference between {} and the others?",
    "The article compares {} with older ones.",
    "Many people have never heard of {}.",
    "This work is not licensed under {}.",
    "It is no longer available under {}.",
    "She studied at MIT and later moved to Berkeley.",
    "The Apache web server was restarted after version 2.0 came out.",
    "The museum is open to the general public.",
    "You need a driving license to rent a car.",
    "The shop is licensed under state law.",
    "He was released under supervision.",
    "All seats are reserved, and human rights matter to all.",
    "The domain was sold to a public company.",
    "Permission was granted to build the bridge free of charge.",
    "Send a copy by cc to the creative team.",
    "The bill was passed by NC, then by ND and last by SA.",
    "This program is free for all students.",
)
_COMMON_WORDS = (
    "the of and a to in is it that for on was with as at by this be from or are you not can may "
    "any all no if one has been under work file use text source version public 2 3 4 0 sa nd "
    "mit und der die de la le et el en"
).split()


def templates() -> dict[str, list[str]]:
    """Return each family's notices (in American and British spelling), tags and passages."""
    by_family = {}
    for key, family in FAMILIES.items():
        names = {
            *family.names,
            *(name.replace("icense", "icence") for name in family.names),
        }
        notices = [
            notice.format(name)
            for notice in _NOTICE_TEMPLATES
            for name in sorted(names)
        ]
        by_family[key] = [*notices, *_format_licence_tags(key), *family.passages]
    return by_family


def generate_labelled_paragraphs(
    per_family: int = 160, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic (paragraph, family) pairs: noisy templates and negative examples."""
    rng, examples = random.Random(seed), []
    for key, family in FAMILIES.items():
        for _ in range(per_family):
            is_notice = family.names and (not family.passages or rng.random() < 0.7)
            text = rng.choice(_NOTICE_TEMPLATES if is_notice else family.passages)
            text = text.format(rng.choice(family.names)) if is_notice else text
            examples.append((_add_noise(rng, _add_random_copyright(rng, text)), key))
        examples += [
            (_add_noise(rng, tag), key) for tag in _format_licence_tags(key) * 3
        ]

    names = [name for family in FAMILIES.values() for name in family.names]
    for _ in range(2 * per_family):
        fake_notice = rng.choice(_NOTICE_TEMPLATES).format(
            f"the {_random_word(rng)} License"
        )
        mention = rng.choice(_MENTION_TEMPLATES).format(rng.choice(names))
        filler = _random_filler(rng, rng.choice([1, 3, 10, 40, 150]))
        examples += [
            (_add_noise(rng, text), UNKNOWN_FAMILY)
            for text in (fake_notice, mention, filler)
        ]
    # Add negatives with SPDX prefixes, since short tokens occur by chance in any long text.
    prefixes = sorted(
        {spdx_ids[0].partition("-")[0] for spdx_ids in _SPDX_IDENTIFIERS.values()}
    )
    for _ in range(per_family // 4):
        fragments = (
            f"{prefix} {_random_filler(rng, 30)}" for prefix in rng.sample(prefixes, 4)
        )
        examples.append((" ".join(fragments), UNKNOWN_FAMILY))
    return examples


def _format_licence_tags(family: str) -> list[str]:
    return [
        tag.format(name)
        for tag in _TAG_TEMPLATES
        for name in _SPDX_IDENTIFIERS.get(family, ())
    ]


def _add_random_copyright(rng: random.Random, text: str) -> str:
    header = f"Copyright (c) {rng.randint(1990, 2025)} {_random_word(rng)}."
    return rng.choice(
        [text, text, f"{header} {text}", f"{header} All rights reserved. {text}"]
    )


def _add_noise(rng: random.Random, text: str) -> str:
    if rng.random() < 0.2:
        text = text.replace("icense", "icence")
    words = text.split()
    sampled_words = [word for word in words if len(words) < 12 or rng.random() > 0.03]
    prefix, suffix = (
        _random_filler(rng, rng.choice([0, 0, 0, 3, 10, 60])) for _ in range(2)
    )
    return " ".join([prefix, *sampled_words, suffix]).strip()


def _random_filler(rng: random.Random, n_words: int) -> str:
    words = (
        rng.choice([rng.choice(_COMMON_WORDS), _random_word(rng)])
        for _ in range(n_words)
    )
    return " ".join(words)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
