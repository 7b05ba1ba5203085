"""Text templates for detecting common licenses."""

from typing import NamedTuple

PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED = TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
)


class Template(NamedTuple):
    """A license text to match, with its SPDX identifier and its category from `TERMS`."""

    license: str
    terms: str
    text: str


# Distinctive passages from license texts and standard notices.
_PASSAGES = [
    Template(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "Apache-2.0",
        PERMISSIVE,
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "BSD-2-Clause",
        PERMISSIVE,
        "in the documentation and/or other materials provided with the distribution. This software "
        "is provided by the copyright holders and contributors",
    ),
    Template(
        "BSD-3-Clause",
        PERMISSIVE,
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    Template(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain",
    ),
    Template("LicenseRef-all-rights-reserved", RESTRICTED, "All rights reserved"),
]

# License names as they appear in short notices.
_NAMES = {
    ("MIT", PERMISSIVE): ["the MIT License"],
    ("Apache-2.0", PERMISSIVE): [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ],
    ("BSD-2-Clause", PERMISSIVE): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", PERMISSIVE): ["the BSD 3-Clause License"],
    ("ISC", PERMISSIVE): ["the ISC License"],
    ("MPL-2.0", COPYLEFT): ["the Mozilla Public License 2.0"],
    ("CC0-1.0", PUBLIC_DOMAIN): ["CC0 1.0"],
}

# GNU licenses: (short name, name qualifier, versions).
_GNU = [
    ("GPL", "", ["2", "3"]),
    ("LGPL", "Lesser ", ["2.1", "3"]),
    ("AGPL", "Affero ", ["3"]),
]

# Creative Commons licenses: (code, spelled-out conditions, terms).
_CREATIVE_COMMONS = [
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
]


def build_standard_templates() -> list[Template]:
    """Build the default templates from license passages, short notices and SPDX tags."""
    templates, names = list(_PASSAGES), dict(_NAMES)
    for code, qualifier, versions in _GNU:
        for version in versions:
            spdx, name = (
                f"{code}-{float(version)}",
                f"the GNU {qualifier}General Public License",
            )
            names[spdx, COPYLEFT] = [f"{name}, version {version}"]
            grant = f"{name} as published by the Free Software Foundation, either version {version}"
            templates.append(Template(spdx, COPYLEFT, f"under the terms of {grant}"))
    for code, conditions, terms in _CREATIVE_COMMONS:
        for version in ("2.0", "3.0", "4.0"):
            full_name = f"a Creative Commons {conditions} {version}"
            names[f"CC-{code}-{version}", terms] = [f"CC {code} {version}", full_name]
    for (spdx, terms), aliases in names.items():
        templates += [Template(spdx, terms, f"under {name}") for name in aliases]
        templates.append(Template(spdx, terms, f"SPDX-License-Identifier: {spdx}"))
    return templates
