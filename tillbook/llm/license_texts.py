"""Reference texts of common licenses, notices and one-line statements, keyed by SPDX identifier."""

from collections.abc import Iterator

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

# Optional title and full text of each short license.
FULL_TEXTS = {
    "MIT": ("MIT License", _MIT),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_TERMS + _BSD_DISCLAIMER),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "ISC": ("ISC License", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    "0BSD": ("BSD Zero Clause License", _ISC_GRANT + _ISC_DISCLAIMER),
    "Zlib": ("zlib License", _ZLIB),
}

# Size and SHA-256 of each long license's canonical form, from ``licenses.compute_license_digests``.
# A second entry for the same license omits the appendix that follows the end of its terms.
LONG_LICENSE_DIGESTS = [
    (
        "Apache-2.0",
        9860,
        "e0929963cae25d28421ba695a02eb9efb3f3a9574c784d3cffd80f86b9f89247",
    ),
    (
        "Apache-2.0",
        8844,
        "684a675767c339db44e69d3369a039b3f375c333c699da6457e6149857e6f325",
    ),
    (
        "Artistic-1.0-Perl",
        5792,
        "849da581ebf5347dadefca7951fa708a621b14ce27f221c390c63a78433e4e9a",
    ),
    (
        "CC0-1.0",
        6669,
        "a41a6fea9417fd9e5669df2712533c8c60a3adf3379354d30979e06f1949f5ed",
    ),
    (
        "GFDL-1.2",
        19537,
        "450e2698788e3550bf5ab60a4f03c29aa9e03b79b536585688be1cdc0e2fbc68",
    ),
    (
        "GFDL-1.3",
        21967,
        "a269956cc1194192b181852bba2d9cc08c2a3fbbb90c77ad9c0f52fb330536d7",
    ),
    (
        "GPL-1.0",
        11724,
        "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b",
    ),
    (
        "GPL-1.0",
        9376,
        "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    ),
    (
        "GPL-2.0",
        17072,
        "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
    ),
    (
        "GPL-2.0",
        14440,
        "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    ),
    (
        "GPL-3.0",
        33317,
        "a6e6cd65d190dd3fb92b98315828091e2b0ad073fa1f58c614861c97c06ebbeb",
    ),
    (
        "GPL-3.0",
        30881,
        "1b9f529af0c06eef36491c720510f2d7cbe4758198649b712578b6f13c493ba4",
    ),
    (
        "LGPL-2.0",
        24065,
        "85255a6108bbc020151243d532ece099b608d5c1f321a5e4ca9b87e97847af3b",
    ),
    (
        "LGPL-2.0",
        22214,
        "b964e48e22cd7b0665cdb7e2bb9d7eef45ef22d40db01dafd133d64ae7227409",
    ),
    (
        "LGPL-2.1",
        25146,
        "87f8ab6fd440c07fd588054519a92b3cb8606cb300a7fe462213417c5fe1b44c",
    ),
    (
        "LGPL-2.1",
        23296,
        "228f69b824d2e627b3470677df6b29a757d8e25faedd638ee38b736258d6895e",
    ),
    (
        "LGPL-3.0",
        7064,
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    ),
    (
        "MPL-1.1",
        22405,
        "c5e02b33dc7b2fee7a53d2b6e529621aadb490508834d343ba838500dbb80757",
    ),
    (
        "MPL-2.0",
        14296,
        "9a6bf2ec3c551bb85253cf37e16e1874ac8f85ae61aae38f66cd6af01d7f29e0",
    ),
]

# Standard header notices for long licenses, plus the "All rights reserved" notice.
NOTICES = {
    "Apache-2.0": _APACHE_NOTICE,
    "MPL-2.0": _MOZILLA_NOTICE,
    "GPL-2.0-or-later": _GNU_NOTICE.format("General", 2),
    "GPL-3.0-or-later": _GNU_NOTICE.format("General", 3),
    "LGPL-3.0-or-later": _GNU_NOTICE.format("Lesser General", 3),
    "AGPL-3.0-or-later": _GNU_NOTICE.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Full license names that one-line statements may use instead of the SPDX identifier.
_LICENSE_NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    **{license_id: title for license_id, (title, _) in FULL_TEXTS.items()},
}
_STATEMENT_PREFIXES = [
    f"{subject}{verb} under {article}"
    for subject in ("", "This work is ", "This project is ", "This software is ")
    for verb in ("licensed", "released", "distributed")
    for article in ("", "a ", "the ")
]


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every built-in license text variant."""
    for license_id, (title, text) in FULL_TEXTS.items():
        for heading in ("", title, f"The {title}", f"The {title} ({license_id})"):
            yield license_id, f"{heading}\n{text}"
    yield from NOTICES.items()
    for license_id, name in _LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for prefix in _STATEMENT_PREFIXES:
            yield license_id, prefix + name
            yield license_id, prefix + license_id
