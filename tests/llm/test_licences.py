"""Licences of made-up files: headers, whole licences, short lines, cosines, and folders above."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from switchboard.llm.licence_texts import NAMES, TEXTS, common_notices, words
from switchboard.llm.licences import Notices, _words, licensed, noticed

# The files below are made up for the test.
FILES = [
    ("a/LICENSE", "Some project\n\nLicensed under the Apache License, Version 2.0.\n", "Apache-2.0", "own"),
    ("a/x.py", "print(1)", "Apache-2.0", "inherited"),
    ("a/b/c/y.py", None, "Apache-2.0", "inherited"),
    ("a/b/z.py", "# This work is licensed under the GNU General Public License version 3\nthe code", "GPL-3.0", "own"),
    ("a/d/COPYING.txt", "released under MIT License", "MIT", "own"),
    ("a/d/e/w.py", "", "MIT", "inherited"),
    ("a/d/e/w.py", "", "MIT", "inherited"),
    ("ab/v.py", "the licence of this text is the one that its readers give it by law", None, None),
    ("top.py", "of the in and", None, None),
    (None, "Released under the MIT License", "MIT", "own"),
    (None, "nothing", None, None),
]

CODE = "\n\n" + "\n".join(f"value_{i} = compute(input_{i}, {i})" for i in range(300))
GNU = """ * This {1} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {0}General Public
 * License as published by the Free Software Foundation; either
 * version {2} of the License, or (at your option) any later version.
 *
 * This {1} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * {0}General Public License for more details.
 *
 * You should have received a copy of the GNU {0}General Public License along with this {1}; if not, write to the
 * Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA  02110-1301  USA"""
WHOLE = {name: text for name, _, text in TEXTS}

PASSAGES = [
    ("GPL-2.0", "/*\n * Copyright (C) 2011 A. Writer\n *\n" + GNU.format("", "program", "2") + "\n */" + CODE),
    ("GPL-3.0", GNU.format("", "program", "3") + CODE),
    ("LGPL-2.1", GNU.format("Lesser ", "library", "2.1") + CODE),
    ("LGPL-3.0", GNU.format("Lesser ", "library", "3") + CODE),
    ("LGPL-2.0", GNU.format("Library ", "library", "2") + CODE),
    ("AGPL-3.0", GNU.format("Affero ", "program", "3") + CODE),
    ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone may copy this text." + CODE),
    ("LGPL-2.1", "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n\n The text." + CODE),
    ("BSD-2-Clause", "Copyright (c) 2020, A. Writer\nAll rights reserved.\n\n" + WHOLE["BSD-2-Clause"].replace(". ", ".\n\n")),
    ("BSD-3-Clause", "Copyright (c) 2020, A. Writer\nAll rights reserved.\n\n" + WHOLE["BSD-3-Clause"].replace(". ", ".\n\n")),
    ("BSD-3-Clause", "# Copyright 2020 A. Writer\n#\n# " + WHOLE["BSD-3-Clause"].replace("\n", "\n# ").replace("copyright holder nor", "Example Company nor") + CODE),
    ("ISC", "Copyright 2020 A. Writer\n\n" + WHOLE["ISC"]),
    ("MIT", "Copyright 2020 A. Writer\n\n" + WHOLE["MIT"] + "\n\nThe above notice shall be included in all copies." + CODE),
    ("Unlicense", WHOLE["Unlicense"] + "\n\nAnyone is free to use it."),
    ("Zlib", WHOLE["Zlib"]),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-3.0", "a text\nThis work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.\nmore of the text"),
    (None, "Licensed under CC BY-NC-SA 2.5."),
    (None, "Licensed under the GNU General Public License version 1"),
    ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later" + CODE),
    ("LGPL-2.1", "/* SPDX-License-Identifier: LGPL-2.1-only */" + CODE),
    ("ISC", "# SPDX-License-Identifier: ISC" + CODE),
    ("BSD-2-Clause", "# SPDX-License-Identifier: BSD-2-Clause" + CODE),
    (None, "mit\nDer Weg mit dem Rad\nthe license"),
    (None, "We talked about the program, its copyright and the public, under the terms of a free press." * 5),
    ("MIT", "word " * 400_000 + "\nReleased under the MIT License.\n" + "x" * 1_000_000),
]


def test_own_and_inherited_licences(spark):
    frame = spark.createDataFrame([(p, t, 1) for p, t, _, _ in FILES], "path string, text string, licence int")
    got = sorted(((r.path, r.licence, r.origin) for r in licensed(frame.repartition(3)).collect()), key=str)
    assert got == sorted(((p, l, o) for p, _, l, o in FILES), key=str)
    assert licensed(frame.where("false")).count() == 0


def test_versions_and_variants_are_told_apart(spark):
    frame = spark.createDataFrame([(str(i), t) for i, (_, t) in enumerate(PASSAGES)], "path string, text string")
    got = {int(r.path): r.licence for r in noticed(frame.coalesce(2)).collect()}
    assert [got[i] for i in range(len(PASSAGES))] == [name for name, _ in PASSAGES]


def test_every_name_and_identifier_is_known(spark):
    rows = [(f"{licence}/{i}", text) for licence, names in NAMES.items()
            for i, text in enumerate([*(f"Released under the {n}." for n in names), f"SPDX-License-Identifier: {licence}"])]
    got = noticed(spark.createDataFrame(rows, "path string, text string").coalesce(2)).collect()
    assert {r.path: r.licence for r in got} == {path: path.split("/")[0] for path, _ in rows}


def test_cosines_equal_those_of_plain_counts():
    notices = common_notices()
    known = Notices(notices)
    seen = Counter(w for n in notices for w in set(words(n.text)))

    def vector(text):
        return {w: (1 + math.log(c)) * (1 + math.log((1 + len(notices)) / (1 + max(seen[w], 1)))) for w, c in Counter(words(text)).items()}

    def cosine(a, b):
        return sum(x * b.get(w, 0) for w, x in a.items()) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    vectors = [vector(n.text) for n in notices]
    for _, text in PASSAGES[:-1]:
        own, has = vector(text), set(words(text))
        want = max([0, *(cosine(own, v) for n, v in zip(notices, vectors) if n.needs <= has and not n.lacks & has)])
        hashes = _words([text]).hashes()
        _, got = known.best(hashes, np.zeros(len(hashes), dtype=np.int64), 1, 0.3)
        assert got[0] == pytest.approx(want if want >= 0.3 else 0)
