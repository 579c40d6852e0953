"""Texts of common licenses and license notices, keyed by SPDX identifier where one exists."""

from collections.abc import Iterator
from itertools import product

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# Full license texts and standard file headers. Each also matches with one of its names as a title.
TEXTS = {
    "MIT": _MIT,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    "GPL-2.0-or-later": _GPL_GRANT.format(2),
    "GPL-3.0-or-later": _GPL_GRANT.format(3),
    "All-Rights-Reserved": "All rights reserved.",
}

# Digests of long licenses after normalization, as computed by ``licenses.read_catalog`` from the published texts.
# Where a license has two digests, the second is for the text truncated at "END OF TERMS AND CONDITIONS".
DIGESTS = (
    ("Apache-2.0", "4426a547b4264070f686c0df9978fb807565f4df7c5d752101e55e4b893dfee4"),
    ("Apache-2.0", "2c46a310bf49ee6562249dce3315af02734b9487d52d8267c3644481cc0a67c7"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "88581b799d230d246a0c62a601b733f33c137f816ce438608f850533090ec50c"),
    (
        "GFDL-1.2-only",
        "18d94e933da26b0fb91f4dd3c66fc85fe6cc678ea94c323fac8c676db976f506",
    ),
    (
        "GFDL-1.3-only",
        "64a07001d407e820e7668ba99c862894d130609a202c0c14aeea5c21dbfca83d",
    ),
    (
        "GPL-1.0-only",
        "b9137337ed5a8dfd98e79769ae02ed70a8204d663d26cdf8f27b98deacbea7d2",
    ),
    (
        "GPL-1.0-only",
        "43a2aede284c1490d2525de198f986a7a7048c28b67de3f56e8cad940e53a245",
    ),
    (
        "GPL-2.0-only",
        "8b138a773c38c52fde763521cd3a56b92ab109bb12bdeff577371d8becf4ca02",
    ),
    (
        "GPL-2.0-only",
        "d8cea4d4f2876529460ef4f8e5c5a0eec1882c02e89c8d3a55f479d427a08acc",
    ),
    (
        "GPL-3.0-only",
        "894e8564582e0a7f4af52c4d53f41b480ad88d73871df8041dab7962b5d160b8",
    ),
    (
        "GPL-3.0-only",
        "3dbd1fb3cbdab580a0e25f50ea1bbd6ee5b1de0b33602cb26462bd7342b7c14a",
    ),
    (
        "LGPL-2.0-only",
        "a8c68c146edace0ba39a1cfd62a515dec3b6e4463c506896efd50c0f2c513510",
    ),
    (
        "LGPL-2.0-only",
        "8c4c8e6b295f20556cc0d2ba4e2515eaeb128a58a932bcbe2a6ba36cbbdfcdb2",
    ),
    (
        "LGPL-2.1-only",
        "ee9b76cea32c902fd70e3018c492245e78f05227ed5745dc8adecb658d5e792f",
    ),
    (
        "LGPL-2.1-only",
        "b5b7f0e53b5d0cb31166db6eec298f0b28e1ec7da63eea32aec6d5e74df8b516",
    ),
    (
        "LGPL-3.0-only",
        "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a",
    ),
    ("MPL-1.1", "8f0d9700d538df473a9c56d834100cf62c395f066f01c2d6359b1345371aba67"),
    ("MPL-2.0", "0b11ecc14fb234ea3fef0528c8ab0e150dc0027204d0980e90a48525f8bd757b"),
)

_GNU = {
    "GPL": "General Public",
    "LGPL": "Lesser General Public",
    "AGPL": "Affero General Public",
}
_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# One-sentence notices follow the template "<subject> <verb> under <article> <name> <ending>".
_SUBJECTS = (
    "",
    "this work is",
    "this project is",
    "this software is",
    "this file is",
    "content is",
)
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "a", "the", "the terms of the")
_ENDINGS = ("", "license")


def names() -> dict[str, tuple[str, ...]]:
    """Map each license identifier to the aliases used for it in notices."""
    aliases = dict.fromkeys(
        ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD", "Zlib", "Unlicense"), ()
    )
    aliases["Apache-2.0"] = ("Apache License 2.0", "Apache License, Version 2.0")
    aliases["MPL-2.0"] = (
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    )
    aliases["CC0-1.0"] = ("CC0", "CC0 1.0 Universal")
    for family, version in _GNU_VERSIONS:
        short_version = version.removesuffix(".0")
        full_name = f"GNU {_GNU[family]} License"
        variants = (
            f"{family}-{version}",
            f"{family}v{short_version}",
            f"{full_name} v{version}",
            f"{full_name}, version {short_version}",
        )
        aliases[f"{family}-{version}-only"] = variants
        aliases[f"{family}-{version}-or-later"] = tuple(
            f"{name} or later" for name in variants[1:]
        )
    for kind, (version, jurisdiction) in product(_CC_KINDS, _CC_VERSIONS.items()):
        full_name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in kind.split('-'))} {version}"
        aliases[f"CC-{kind}-{version}"] = (full_name, f"{full_name} {jurisdiction}")
    return aliases


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield every known ``(license, text)`` pair. There are about 20,000, nearly all short one-sentence notices."""
    yield from TEXTS.items()
    for identifier, aliases in names().items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for name, ending in product((identifier, *aliases), _ENDINGS):
            yield identifier, f"License: {name} {ending}"
            for subject, verb, article in product(_SUBJECTS, _VERBS, _ARTICLES):
                yield identifier, f"{subject} {verb} under {article} {name} {ending}"
            if identifier in TEXTS:
                for title in (
                    f"{name} {ending}",
                    f"The {name} {ending}",
                    f"The {name} {ending} ({identifier})",
                ):
                    yield identifier, f"{title}\n\n{TEXTS[identifier]}"
