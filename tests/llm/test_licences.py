"""Licence notices in made-up texts."""

import textwrap

import pytest

from ledgerloom.llm.licences import SENTENCES, scan

MIT = (SENTENCES["mit-permission"] + " (the \"Software\"), to deal in the Software without restriction.\n\n" + SENTENCES["mit-notice"]
       + ".\n\n" + SENTENCES["as-is"] + ", express or implied.")


def test_scan(spark):
    rows = [("Some text.\nReleased under  the MIT license.\nMore.", ["MIT"]), ("LICENSED UNDER CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
            ("Intro. Licensed under the Apache License, Version 2.0. All rights reserved.", ["Apache-2.0"]),
            ("you may not use this file except in compliance with the License. You may obtain a copy of the License at\n http://x", ["Apache-2.0"]),
            ("You may obtain a copy of the License at x", []), (MIT.split(", express")[0] + ".", ["MIT"]),
            ("All rights reserved.\n" + SENTENCES["bsd-redistribution"] + ":", ["BSD"]), ("A licence to sing.", []),
            (None, []), ("", []), ("word " * 50000 + ". All rights reserved.", ["proprietary"]), ("Released under the MIT License." * 2, ["MIT"])]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)] + [(None, "All rights reserved", "x")],
                                 "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in scan(docs).collect()}
    assert got == {**{i: e for i, (_, e) in enumerate(rows)}, None: ["proprietary"]}
    assert scan(docs.limit(0)).count() == 0


GNU = ("{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by the Free "
       "Software Foundation{3} either version {4} of the License, or (at your option) any later version.\n\n{0} is distributed in "
       "the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY.")
#: Notices as their licences publish them, below made-up copyright lines.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
           "persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice "
           "and this permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS "
           "PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
           "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                  "with the License. You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0-or-later": GNU.format("This program", ":", "General Public License", ",", "3"),
    "GPL-2.0-or-later": GNU.format("This program", ";", "General Public License", ";", "2"),
    "LGPL-2.1-or-later": GNU.format("This library", ";", "Lesser General Public License", ";", "2.1"),
    "AGPL-3.0-or-later": GNU.format("This program", ":", "Affero General Public License", ",", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy "
                    "of this license, visit http://creativecommons.org/licenses/by-sa/4.0/.",
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
               "this software to the public domain worldwide. This software is distributed without any warranty.",
}


@pytest.mark.parametrize("width,prefix", [(10_000, ""), (70, ""), (40, " * "), (76, "# ")])
def test_published_notices(spark, width, prefix):
    wrapped = lambda t: "\n".join(prefix + line for part in t.split("\n") for line in textwrap.wrap(part, width) or [""])
    docs = spark.createDataFrame([(name, wrapped(f"Copyright (c) 2020 A. Author\n\n{t}")) for name, t in NOTICES.items()],
                                 "doc_id string, text string")
    assert {r.doc_id: r.licences for r in scan(docs).collect()} == {name: [name] for name in NOTICES}


def test_only_whole_sentences(spark):
    rows = ["This is not released under the MIT License.", "Released under the MIT License-free terms.", "Unreleased under the MIT License",
            "Licensed under the Apache License, Version 2.0.1", "." * 200_000 + " license"]
    assert not any(r.licences for r in scan(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect())


def test_tags_titles_and_short_notices(spark):
    reserved = "Copyright 2020 A. Author. All rights reserved.\n\n"
    rows = [("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]), ("/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", ["GPL-2.0"]),
            ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]), ("This file is licensed under the MIT license.", ["MIT"]),
            ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0"]),
            ("\n                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
            (reserved + NOTICES["Apache-2.0"], ["Apache-2.0"]), (reserved + NOTICES["MPL-2.0"], ["MPL-2.0"]), (reserved, ["proprietary"]),
            (reserved + "Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.", ["BSD"]),
            ("We compare the GNU General Public License version 3 with others.", []), ("An SPDX-License-Identifier: tag names it.", [])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in scan(docs).collect()} == {i: e for i, (_, e) in enumerate(rows)}
