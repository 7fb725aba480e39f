"""Default catalog of license texts and one-line notices, with their SPDX ids."""

from itertools import product
from typing import NamedTuple


class LicenseText(NamedTuple):
    """A text variant that grants a license or reserves rights."""

    license_id: str
    terms: str
    text: str


# License categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "no_derivatives", "non_commercial")
ALL_RIGHTS_RESERVED = LicenseText(
    "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

# Components of a one-line notice, such as "This work is licensed under the MIT License".
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "the", "the terms of the")

# GNU licenses: (short name, full name, version).
_GNU = (
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
)

# Creative Commons licenses: (short name, full name, terms).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)


def build_license_variants(
    license_id: str, terms: str, names: list[str], body: str = ""
) -> list[LicenseText]:
    """Build one-line notices for each license name, plus the body with and without a title."""
    texts = [
        " ".join(parts)
        for parts in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, names)
    ]
    texts.append(f"SPDX-License-Identifier: {license_id}")
    if body:
        titles = ["", *names, *(f"The {name} ({license_id})" for name in names)]
        texts += [f"{title}\n\n{body}" for title in titles]
    return [LicenseText(license_id, terms, text) for text in texts]


def default_license_texts() -> list[LicenseText]:
    """Return the default license catalog."""
    catalog = [ALL_RIGHTS_RESERVED]
    for license_id, name, body in (
        ("MIT", "MIT License", _MIT),
        ("ISC", "ISC License", _ISC.format(condition=_ISC_CONDITION)),
        ("0BSD", "BSD Zero Clause License", _ISC.format(condition="")),
        ("BSD-2-Clause", "BSD 2-Clause License", _BSD.format(third_clause="")),
        (
            "BSD-3-Clause",
            "BSD 3-Clause License",
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ),
        ("Apache-2.0", "Apache License, Version 2.0", _APACHE_HEADER),
    ):
        catalog += build_license_variants(
            license_id, "permissive", [license_id, name], body
        )
    catalog += build_license_variants(
        "MPL-2.0", "copyleft", ["Mozilla Public License 2.0"], _MOZILLA_HEADER
    )
    catalog += build_license_variants(
        "CC0-1.0", "public_domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]
    )
    for short_name, name, version in _GNU:
        names = [f"{name}, version {version}", f"{short_name}v{version}"]
        catalog += build_license_variants(
            f"{short_name}-{version}.0-only", "copyleft", names
        )
        header = _GNU_HEADER.format(name=name, version=version)
        names = [f"{name} or later" for name in names]
        catalog += build_license_variants(
            f"{short_name}-{version}.0-or-later", "copyleft", names, header
        )
    for short_name, name, terms in _CREATIVE_COMMONS:
        names = [
            f"CC {short_name} 4.0",
            f"Creative Commons {name} 4.0 International License",
        ]
        catalog += build_license_variants(
            f"CC-{short_name}-4.0", terms, [*names, f"a {names[-1]}"]
        )
    return catalog
