"""Supported licenses and the reference sentences used to detect them."""

from __future__ import annotations

from dataclasses import dataclass

# License categories, from most to least restrictive. A document with several licenses gets the first matching category.
CATEGORIES = (
    "noncommercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)

# A bare "All rights reserved". Open licenses often start with one, so it applies only if no other license matches.
PROPRIETARY = "proprietary"


@dataclass(frozen=True)
class License:
    """A license's SPDX identifier, category and matching rules.

    `names` are aliases used in notices such as "Released under ...". Each entry in `passages` is an identifying excerpt
    whose sentences must all appear in order. A match is rejected if the `unless` sentence follows it.
    """

    identifier: str
    category: str
    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()
    unless: str | None = None

    def wordings(self) -> list[str]:
        notices = (f"Licensed under {name}." for name in (self.identifier, *self.names))
        return [*notices, f"SPDX-License-Identifier: {self.identifier}", *self.passages]


# Excerpts from the published license texts and standard notices.
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the Software."
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
APACHE_TITLE = "Apache License. Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution."
MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

GNU_LICENSES = (
    ("GPL", "General Public License", "2.0"),
    ("GPL", "General Public License", "3.0"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3.0"),
    ("AGPL", "Affero General Public License", "3.0"),
)
CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"),
)


def _build_gnu_license(abbr: str, title: str, version: str) -> License:
    header = (
        f"Licensed under the GNU {title} as published by the Free Software Foundation, "
        f"either version {version} of the License, or (at your option) any later version."
    )
    return License(
        f"{abbr}-{version}",
        "copyleft",
        (f"GNU {abbr} {version}", f"GNU {title} {version}"),
        (header,),
    )


LICENSES = (
    License("MIT", "permissive", passages=(MIT_GRANT,)),
    License("ISC", "permissive", passages=(ISC_GRANT,)),
    License(
        "BSD-2-Clause",
        "permissive",
        ("2-clause BSD", "Simplified BSD"),
        (BSD_TWO_CLAUSES,),
        BSD_THIRD_CLAUSE,
    ),
    License(
        "BSD-3-Clause",
        "permissive",
        ("3-clause BSD", "New BSD"),
        (f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}",),
    ),
    License(
        "Apache-2.0", "permissive", ("Apache Software License 2.0",), (APACHE_TITLE,)
    ),
    License("MPL-2.0", "copyleft", ("Mozilla Public License 2.0",), (MOZILLA_NOTICE,)),
    *(_build_gnu_license(*license) for license in GNU_LICENSES),
    *(
        License(
            f"CC-{abbr}-{version}", category, (f"Creative Commons {title} {version}",)
        )
        for abbr, title, category in CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
    ),
    License("CC0-1.0", "public-domain", ("CC0", "Creative Commons Zero 1.0")),
    License("Unlicense", "public-domain", passages=(UNLICENSE_GRANT,)),
    License(
        "LicenseRef-All-Rights-Reserved",
        PROPRIETARY,
        passages=("All rights reserved.",),
    ),
)
