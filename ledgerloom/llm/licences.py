"""Licence notices recognised sentence by sentence.

Known licence sentences are listed in a catalogue, whose line numbers identify
them.  They are searched for word by word, so that line breaks, comment signs
and punctuation within a notice do not matter; the identifiers found, in order,
are then compared with rules, each the sentence sequence of one licence notice.
Everything is built from DataFrame functions, row by row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_parquet_table

_GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
        "Foundation")
_ISC = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted"
#: Creative Commons licences by their codes.
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Identifiers in SPDX tags, and the licences they stand for where these go by another name here.
_TAGS = {**{i: i for i in ("Apache-2.0", "MIT", "GPL-2.0", "GPL-3.0", "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-or-later",
                           "LGPL-3.0-or-later", "AGPL-3.0-or-later", "MPL-1.1", "MPL-2.0", "EPL-2.0", "ISC", "0BSD", "BSL-1.0",
                           "Zlib", "Unlicense", "CC0-1.0", *(f"CC-{code}-4.0" for code in _COMMONS))},
         "GPL-2.0-only": "GPL-2.0", "GPL-3.0-only": "GPL-3.0", "BSD-2-Clause": "BSD", "BSD-3-Clause": "BSD"}
#: First lines of licence texts.
_TITLES = {"Apache-2.0": "Apache License Version 2.0", "GPL-2.0": "GNU General Public License Version 2",
           "GPL-3.0": "GNU General Public License Version 3", "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
           "LGPL-3.0": "GNU Lesser General Public License Version 3", "AGPL-3.0": "GNU Affero General Public License Version 3",
           "MPL-2.0": "Mozilla Public License Version 2.0"}
#: Short notices: what is licensed, and under what.
_SUBJECTS = ("This file is licensed", "This project is licensed", "This software is licensed", "This code is licensed", "Licensed",
             "Distributed")
_NAMED = {"MIT": "the MIT License", "Apache-2.0": "the Apache License, Version 2.0", "BSD": "the BSD License",
          "BSD/style": "a BSD-style license"}
#: Stated by a sentence that most open licences carry too, so it counts only where no other licence is found.
RESERVED = "proprietary"
#: Licence sentences, or their parts up to a comma or bracket, as published in notices and licence texts.
SENTENCES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "apache-may-not": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "mit": "Released under the MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    "gpl3": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl-redistribute": _GNU.format("General Public License"),
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "bsd-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                          "provided that the following conditions are met",
    "reserved": "All rights reserved",
    "library-free": "This library is free software",
    "gpl2-only": _GNU.format("General Public License version 2"),
    "gpl3-only": _GNU.format("General Public License version 3"),
    "lgpl-redistribute": _GNU.format("Lesser General Public License"),
    "library-gpl-redistribute": _GNU.format("Library General Public License"),
    "agpl-redistribute": _GNU.format("Affero General Public License"),
    **{f"or-later-{v}": f"either version {v} of the License, or (at your option) any later version" for v in ("2", "2.1", "3")},
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl-2-v": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
               "License v. 2.0",
    "isc-permission": _ISC.format("and/or"),
    "isc-permission-and": _ISC.format("and"),
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
             "and accompanying documentation covered by this license",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
            "to alter it and redistribute it freely",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0": "the author(s) have dedicated all copyright and related and neighboring rights to this software to the public "
           "domain worldwide",
    "cc0-marked": "This work is marked with CC0 1.0",
    **{f"CC-{code}-{v[:3]}/{a}": f"This work is licensed under {a} Creative Commons {name} {v} License"
       for code, name in _COMMONS.items() for v in ("4.0 International", "3.0 Unported") for a in ("a", "the")
       if (code, v, a) != ("BY", "4.0 International", "a")},
    **{f"CC-{code}-4.0/short": f"This work is licensed under CC {code} 4.0" for code in _COMMONS},
    **{f"{licence}/tag {tag}": f"SPDX-License-Identifier: {tag}" for tag, licence in _TAGS.items()},
    **{f"{licence}/title": title for licence, title in _TITLES.items()},
    **{f"{licence}/{subject}": f"{subject} under {name}" for licence, name in _NAMED.items() for subject in _SUBJECTS
       if (licence, subject) != ("Apache-2.0", "Licensed")},
    "BSD/governed": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
}
#: Licences and the sentences that state them, in order.
RULES = [
    ("Apache-2.0", ["apache"]),
    ("Apache-2.0", ["apache-may-not", "apache-copy"]),
    ("MIT", ["mit"]),
    ("MIT", ["mit-permission", "mit-notice", "as-is"]),
    ("GPL-3.0", ["gpl3"]),
    ("GPL", ["gpl-free", "gpl-redistribute"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("BSD", ["bsd-redistribution"]),
    ("BSD", ["reserved", "bsd-redistribution"]),
    (RESERVED, ["reserved"]),
    ("MIT", ["reserved", "mit-permission", "mit-notice", "as-is"]),
    ("GPL", ["gpl-redistribute"]),
    ("GPL-2.0-or-later", ["gpl-redistribute", "or-later-2"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "or-later-3"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-redistribute", "or-later-2"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-redistribute", "or-later-3"]),
    ("GPL-2.0", ["gpl2-only"]),
    ("GPL-3.0", ["gpl3-only"]),
    ("LGPL", ["lgpl-redistribute"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute", "or-later-2.1"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute", "or-later-3"]),
    ("LGPL", ["library-gpl-redistribute"]),
    ("LGPL-2.0-or-later", ["library-gpl-redistribute", "or-later-2"]),
    ("AGPL", ["agpl-redistribute"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute", "or-later-3"]),
    ("MPL-1.1", ["mpl-1.1"]),
    ("MPL-1.1", ["mpl-1.1", "apache-may-not", "apache-copy"]),
    ("MPL-2.0", ["mpl-2"]),
    ("EPL-2.0", ["epl-2"]),
    ("EPL-2.0", ["epl-2-v"]),
    ("0BSD", ["isc-permission"]),
    ("0BSD", ["isc-permission-and"]),
    ("ISC", ["isc-permission", "isc-notice"]),
    ("ISC", ["isc-permission-and", "isc-notice"]),
    ("BSL-1.0", ["boost"]),
    ("Zlib", ["zlib"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
    ("CC0-1.0", ["cc0-marked"]),
    *[(name.split("/")[0], [name]) for name in SENTENCES if "/" in name],
]
GAP = r"[^\p{L}\p{N}]"
#: A sentence or a part of one ends here, and so does a line, though a sentence may go on in the next.
END = r"(?:[!?:;,()\r\n]|\.(?!\d))"


def normalised(sentence: str) -> str:
    """Lower case, with single blanks in place of everything but letters and digits."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def markers(sentences: list[str]) -> list[str]:
    """A few long words, one at least in each normalised sentence, so that texts without them need no search."""
    left, chosen = [set(s.split()) for s in sentences], []
    while left:
        longest = [{w for w in s if len(w) >= min(7, max(map(len, s)))} for s in left]
        words = sorted(set().union(*longest))
        chosen.append(max(words, key=lambda w: (sum(w in s for s in longest), len(w))))
        left = [s for s in left if chosen[-1] not in s]
    return chosen


def sentence_pattern(sentences: list[str]) -> str:
    """Regular expression whose first group is a normalised sentence in a text, between two ends.

    Each gap between words is looked at once, so long runs of signs take no longer than other text.
    """
    words = "|".join(s.replace(" ", f"{GAP}++") for s in sorted(sentences, key=len, reverse=True))
    return rf"(?i)(?:\A|(?<=[\p{{L}}\p{{N}}])(?={GAP}*?{END})){GAP}*+({words})(?={GAP}*?(?:{END}|\z))"


def scan(docs: DataFrame, sentences: dict[str, str] | None = None, rules: list | None = None) -> DataFrame:
    """(doc_id, sentence_ids, licences) for documents (doc_id, text).

    ``sentence_ids`` are the catalogued sentences in order of appearance,
    numbered from 1; ``licences`` the distinct licences whose rule occurs as
    consecutive identifiers, except rules that lie within a longer matching
    one, and except ``RESERVED`` beside any other licence.  NULL, empty and other texts without notices give empty lists; every
    row gives one row; other columns are ignored.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    number = {name: i for i, name in enumerate(sentences, 1)}
    plain = [normalised(s) for s in sentences.values()]
    stated = F.regexp_extract_all("text", F.lit(sentence_pattern(plain)), F.lit(1))
    ids = F.transform(stated, lambda s: F.array_position(
        F.array(*map(F.lit, plain)), F.regexp_replace(F.lower(s), f"{GAP}+", " ")))
    marked = F.col("text").rlike("(?i)" + "|".join(markers(plain)))
    found = docs.select("doc_id", F.when(marked, ids).otherwise(F.array().cast("array<bigint>")).alias("sentence_ids"))
    left = F.concat(F.lit(","), F.array_join(F.col("sentence_ids").cast("array<string>"), ",,"), F.lit(","))
    longest_first = F.array(*[
        F.struct(F.lit("".join(f",{number[n]}," for n in names)).alias("ids"), F.lit(licence).alias("licence"))
        for licence, names in sorted(rules, key=lambda r: -len(r[1]))])
    start = F.struct(left.alias("left"), F.array().cast("array<string>").alias("licences"))
    matched = F.aggregate(longest_first, start, lambda s, rule: F.when(s["left"].contains(rule["ids"]), F.struct(
        F.replace(s["left"], rule["ids"], F.lit("|")).alias("left"),
        F.concat(s["licences"], F.array(rule["licence"])).alias("licences"))).otherwise(s), lambda s: s["licences"])
    shown = F.when(F.size(F.array_distinct(matched)) > 1, F.array_remove(matched, RESERVED)).otherwise(matched)
    return found.select("doc_id", "sentence_ids", F.when(F.size("sentence_ids") > 0, F.array_sort(F.array_distinct(shown)))
                        .otherwise(F.array().cast("array<string>")).alias("licences"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every stored document."""
    return scan(read_parquet_table(spark, folder, "documents"))
