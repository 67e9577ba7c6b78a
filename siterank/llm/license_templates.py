"""Templates for detecting well-known licences by their names and standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a licence.

    Attributes:
        name: Identifier that distinguishes templates with the same label.
        label: The licence reported for a match.
        text: The text to match. Phrases in square brackets are mandatory, and the rest is matched
            approximately. Without brackets the whole text is mandatory.
    """

    name: str
    label: str
    text: str


# The plain names of the three most common licences.
COMMON_NAMES = (
    Template("mit-name", "mit", "MIT License"),
    Template("apache-name", "apache", "Apache License"),
    Template("gpl-name", "gpl", "General Public License"),
)

_OTHER_NAMES = (
    Template("lgpl-name", "lgpl", "Lesser General Public License"),
    Template("agpl-name", "agpl", "Affero General Public License"),
    Template("mpl-name", "mpl", "Mozilla Public License"),
    Template("epl-name", "epl", "Eclipse Public License"),
    Template("bsd-name", "bsd", "BSD License"),
    Template("isc-name", "isc", "ISC License"),
    Template("cc0-name", "cc0", "CC0 1.0"),
    Template("rights-reserved", "proprietary", "All rights reserved"),
)

# Opening sentences of the licences or their recommended file headers.
_NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    Template(
        "apache-header",
        "apache",
        "Licensed under the [Apache License], Version 2.0 (the License); you may not use this file "
        "except [in compliance with] the License",
    ),
    *(
        Template(
            f"{label}-header",
            label,
            "This program is [free software]: you can redistribute it and/or modify it under the "
            f"terms of the [GNU {variant}General Public License] as published by the Free Software "
            "Foundation",
        )
        for label, variant in (("gpl", ""), ("lgpl", "Lesser "), ("agpl", "Affero "))
    ),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

# Additional conditions of the CC BY variants, mapped from label suffix to full name.
_CC_CONDITIONS = {
    "": "",
    "-sa": "ShareAlike",
    "-nd": "NoDerivatives",
    "-nc": "NonCommercial",
    "-nc-sa": "NonCommercial-ShareAlike",
    "-nc-nd": "NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS = tuple(
    Template(f"cc-by{suffix}-{form}", f"cc-by{suffix}", text)
    for suffix, full_name in _CC_CONDITIONS.items()
    for form, text in (
        ("short", f"CC BY{suffix or ' 4.0'}"),
        ("name", f"Creative Commons Attribution {full_name}"),
    )
)

_SPDX_TAGS = tuple(
    Template(f"{label}-tag", label, f"SPDX-License-Identifier: {label}")
    for label in (
        "mit",
        "apache",
        "gpl",
        "lgpl",
        "agpl",
        "mpl",
        "epl",
        "bsd",
        "isc",
        "unlicense",
    )
)

TEMPLATES = (*COMMON_NAMES, *_OTHER_NAMES, *_NOTICES, *_CREATIVE_COMMONS, *_SPDX_TAGS)
