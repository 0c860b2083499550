"""Notices by which files name common licences: short lines, standard headers, and whole short licences."""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Names of each licence as files write them.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "two-clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License", "three-clause BSD License"],
    "CC-BY-3.0": ["Creative Commons Attribution 3.0 License", "CC BY 3.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"],
    "CC-BY-SA-3.0": ["Creative Commons Attribution-ShareAlike 3.0 License", "CC BY-SA 3.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero 1.0 License"],
    "EPL-2.0": ["Eclipse Public License version 2.0", "Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License version 2", "GNU LGPL v2", "LGPLv2"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU LGPL v3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}

#: Words that make another licence of one family; a passage with one of them is no notice of a licence without it.
VARIANTS = {
    "AGPL": "lesser lgpl",
    "GPL": "affero lesser library agpl lgpl",
    "LGPL": "affero agpl lesser",
    "CC": "nc noncommercial commercial sa sharealike nd noderivatives noderivs zero",
}

#: The GNU licences: what stands before "General Public License", the version, and the date below the title.
GNU = [
    ("GPL-2.0", "", "2", "June 1991"),
    ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.0", "Library ", "2", "June 1991"),
    ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
]

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details. You
should have received a copy of the GNU {0}General Public License along with this program."""

_GNU_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License version {1} as published by the Free Software Foundation."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

#: Headers and whole texts, and words besides the version that a passage must have to be one of them.
TEXTS = [
    ("Apache-2.0", "apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""),
    ("Apache-2.0", "apache", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "redistributions", _BSD.format("")),
    ("BSD-3-Clause", "redistributions endorse", _BSD.format(_NO_ENDORSEMENT)),
    ("ISC", "permission", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS."""),
    ("MIT", "permission charge", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", "mozilla", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", "eclipse", """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "misrepresented", """This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""),
]


@dataclass(frozen=True)
class Notice:
    licence: str
    text: str
    needs: frozenset[str] = frozenset()  # words without which a passage is no such notice
    lacks: frozenset[str] = frozenset()  # words with which it is another licence


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def notice(licence: str, text: str, needs: str) -> Notice:
    """A notice that also needs the words for its version, as it writes them."""
    version = re.search(r"-(\d+)\.(\d+)$", licence)
    own = set(words(needs))
    if version:
        numbers = version[1] if version[2] == "0" else f"{version[1]}|{version[2]}"
        own |= {w for w in words(text) if re.fullmatch(f"[a-z]*({numbers})", w)}
    family = next((v for k, v in VARIANTS.items() if licence.startswith(k)), "")
    return Notice(licence, text, frozenset(own), frozenset(words(family)) - set(words(text)))


def common_notices() -> list[Notice]:
    """Short lines with each licence's names and its SPDX identifier, standard headers, and short licences."""
    found = [notice(*t[::2], t[1]) for t in TEXTS]
    for licence, kind, version, date in GNU:
        texts = (_GNU_HEADER, _GNU_ONLY, "GNU {0}General Public License Version {1}, " + date)
        found += [notice(licence, text.format(kind, version), f"{kind} general public") for text in texts]
    for licence, names in NAMES.items():
        found.append(notice(licence, f"SPDX-License-Identifier: {licence}", f"spdx {licence}"))
        for name in {n for x in names for n in (x, x.replace("License", "Licence"))}:
            found += [notice(licence, text, name) for text in (name, f"Licensed under the {name}", f"This work is licensed under a {name}")]
    return found
