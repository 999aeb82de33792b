"""Find licence texts and notices in documents.

Each line, paragraph and whole text, and each passage as long as a template, is
compared with licence templates by the Dice coefficient of their word bigrams.
Full licences are known by a passage that only they have.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .words import pieces

#: Names in use for licences, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}
#: Identifier, kind, version and date of the GNU licences.
GNU = (("GPL-1.0", "General", "1", "February 1989"), ("GPL-2.0", "General", "2", "June 1991"),
       ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.0", "Library General", "2", "June 1991"),
       ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
       ("AGPL-3.0", "Affero General", "3", "19 November 2007"))
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def notices() -> Iterator[tuple[str, str]]:
    """Notices that differ only in the name and version of the licence."""
    for licence, names in NAMES.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        yield licence, f"License: {licence}"
        for name in names:
            for start in ("Licensed", "Released", "Distributed"):
                yield licence, f"{start} under the {name}."
                yield licence, f"{start} under the terms of the {name}."
    for licence, kind, version, date in GNU:
        yield licence, f"License: {licence}"
        yield licence, f"GNU {kind} Public License Version {version}, {date}"
        for name, later in ((licence, ""), (f"{licence}-or-later", " or later")):
            yield name, f"SPDX-License-Identifier: {name if later else licence + '-only'}"
            yield name, f"Licensed under the GNU {kind} Public License, version {version}{later}."
            yield name, f"This work is licensed under the GNU {kind} Public License, version {version}{later}."
            yield name, (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
                         "Public License as published by the Free Software Foundation, "
                         + (f"either version {version} of the License, or (at your option) any later version." if later
                            else f"version {version} of the License."))
    for code, name in CREATIVE_COMMONS.items():
        for version, place in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            licence = f"CC-{code}-{version}"
            yield licence, f"SPDX-License-Identifier: {licence}"
            yield licence, f"Licensed under CC {code} {version}."
            yield licence, f"This work is licensed under a Creative Commons {name} {version} {place} License."
            yield licence, f"Licensed under the Creative Commons {name} {version} License."
        yield f"CC-{code}-4.0", ("You accept and agree to be bound by the terms and conditions of this Creative Commons "
                                 f"{name} 4.0 International Public License")


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
#: Notices, short licences and passages of long ones, by SPDX identifier; a name may have several texts.
TEMPLATES = (
    *notices(),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by
        Sections 1 through 9 of this document."""),
    ("AGPL-3.0", """"This License" refers to version 3 of the GNU Affero General Public License. "Copyright" also means
        copyright-like laws that apply to other kinds of works, such as semiconductor masks."""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
        and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software"""),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work."""),
    ("CC0-1.0", """to the extent that he or she is an owner of Copyright and Related Rights in the Work, voluntarily elects to
        apply CC0 to the Work and publicly distribute the Work under its terms"""),
    ("GPL-1.0", """This License Agreement applies to any program or other work which contains a notice placed by the copyright
        holder saying it may be distributed under the terms of this General Public License."""),
    ("GPL-2.0", """This License applies to any program or other work which contains a notice placed by the copyright holder saying
        it may be distributed under the terms of this General Public License."""),
    ("GPL-3.0", """"This License" refers to version 3 of the GNU General Public License. "Copyright" also means copyright-like
        laws that apply to other kinds of works, such as semiconductor masks."""),
    ("LGPL-2.0", """This License Agreement applies to any software library which contains a notice placed by the copyright holder
        or other authorized party saying it may be distributed under the terms of this Library General Public License"""),
    ("LGPL-2.1", """This License Agreement applies to any software library or other program which contains a notice placed by the
        copyright holder or other authorized party saying it may be distributed under the terms of this Lesser General Public
        License"""),
    ("LGPL-3.0", """As used herein, "this License" refers to version 3 of the GNU Lesser General Public License, and the "GNU
        GPL" refers to version 3 of the GNU General Public License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
)
LEAST = 0.8
#: Sentences, or parts of them, that say which licence does not apply.
DENIED = re.compile(rb"\b(?:not|never|no longer)\s+(?:licensed|released|distributed|available)\s+under\b"
                    rb"(?:(?!\.\s|\bbut\b|\n\s*\n)[\s\S])*+", re.IGNORECASE)
#: Several licences in one tag, such as ``MIT OR Apache-2.0``.
TAG = re.compile(rb"spdx-license-identifier:([^\n]*)", re.IGNORECASE)
BETWEEN = re.compile(rb"\s(?:and|or|with)\s", re.IGNORECASE)
#: Punctuation counts as white space, except line breaks.
PLAIN = bytes(c if c == 10 or c > 127 or chr(c).isalnum() else 32 for c in range(256))


def bigrams(words: list[bytes]) -> frozenset[tuple[bytes, bytes]]:
    return frozenset(zip(words, words[1:], strict=False))


#: Words too common to tell a licence by.
COMMON = frozenset(b"a also and any are as be by for in is it may of on or other that the this to under with you".split())


def telling(templates: list[list[bytes]], ratio: float) -> dict[tuple[bytes, bytes], list[tuple[int, int]]]:
    """Where templates have bigrams of which one at least is in every text that shares ``ratio`` of a template's."""
    grams = list(map(bigrams, templates))
    seen = Counter(b for own in grams for b in own)
    out = defaultdict(list)
    for i, words in enumerate(templates):
        rarest = sorted(grams[i], key=lambda b: (sum(w in COMMON for w in b), seen[b], b))
        chosen = set(rarest[:int((1 - ratio) * len(rarest)) + 1])
        for at, b in enumerate(zip(words, words[1:], strict=False)):
            if b in chosen:
                out[b].append((i, at))
    return dict(out)


def licence_matches(docs: DataFrame, templates=TEMPLATES, least: float = LEAST) -> DataFrame:
    """Licences named or quoted in each document, by best ``dice`` of at least ``least``.

    Returns doc_id, licence, dice and unit (line, paragraph or text, the smallest
    that fits best, or passage where only a part of one fits), one row per
    document row and licence.  A unit names one licence, the most similar, and so
    do passages that overlap.  Each licence of an SPDX expression counts; those that
    a sentence says do not apply do not.  Case and punctuation do not matter.  NULL
    and empty texts match nothing.  ``templates`` are pairs of a name and a text, such
    as full licences read from a table; texts are compared only with templates whose
    size allows ``least``.
    """
    texts = [text.lower().encode().translate(PLAIN).split() for _, text in templates]
    known = [(name, bigrams(words)) for (name, _), words in zip(templates, texts, strict=True)]
    # At Dice d, the smaller set has at least d / (2 - d) times the bigrams of the larger.
    places = telling(texts, least / (2 - least))

    def scan(text: bytes) -> dict[str, tuple[float, str]]:
        best: dict[str, tuple[float, str]] = {}
        text = DENIED.sub(b" ", text)
        tags = [BETWEEN.split(tag) for tag in TAG.findall(text)]
        text = text.lower().translate(PLAIN)
        whole = text.split()
        found = [(i, b) for i, b in enumerate(zip(whole, whole[1:], strict=False)) if b in places]
        if not found:
            return best

        def add(unit: str, dice: float, name: str) -> None:
            if dice >= least and dice > best.get(name, (0,))[0]:
                best[name] = (dice, unit)

        def compare(unit: str, words: list[bytes]) -> None:
            own = bigrams(words)
            near = {i for b in own if b in places for i, _ in places[b]
                    if 2 * min(len(own), len(known[i][1])) >= least * (len(own) + len(known[i][1]))}
            if near:
                add(unit, *max((2 * len(own & known[i][1]) / (len(own) + len(known[i][1])), known[i][0]) for i in near))

        block: list[bytes] = []
        lines = 0
        for line in [*text.split(b"\n"), b""]:
            if words := line.split():
                compare("line", words)
                block += words
                lines += 1
            else:
                if lines > 1:
                    compare("paragraph", block)
                block, lines = [], 0
        compare("text", whole)
        for names in tags:
            for name in names[len(names) == 1:]:
                compare("line", b"spdx license identifier".split() + name.lower().translate(PLAIN).split())

        passages = []
        # Templates of two words say nothing within a sentence.
        for i, start in {(i, max(0, at - place)) for at, b in found for i, place in places[b] if len(known[i][1]) > 1}:
            name, grams = known[i]
            stop = start + len(texts[i])
            own = bigrams(whole[start:stop])
            shared = len(own & grams)
            dice = 2 * shared / (len(own) + len(grams))
            if dice >= least:
                passages.append((3 * shared - len(own) - len(grams), dice, name, start, stop))
        taken: list[tuple[int, int]] = []
        units = set(best)
        for _, dice, name, start, stop in sorted(passages, reverse=True):
            if all(stop <= a or start >= b for a, b in taken):
                taken.append((start, stop))
                if name not in units:
                    add("passage", dice, name)
        return best

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [(i, name, *found) for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist())
                    for name, found in (scan(text) if text else {}).items()]
            at, names, dice, unit = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(names, pa.string()), pa.array(dice, pa.float64()),
                 pa.array(unit, pa.string())], names=["doc_id", "licence", "dice", "unit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(match, f"doc_id {kind}, licence string, dice double, unit string")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences found in documents."""
    return licence_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"))
