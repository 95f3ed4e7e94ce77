"""Licence notices in documents, found by conditional compression and confirmed word by word.

The words around a licence cue, as far as the longest template reaches, are compressed with each template as a raw
zstandard dictionary. The template that saves the most explains them best; it counts only if the wording then differs by
very little. Line breaks play no part, so a notice may be wrapped at any width.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from barrelhouse.llm.batches import bound_text_batches

#: Licences by identifier, as short notices name them.
NAMES = (
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD", "BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("Apache-2.0", "Apache License 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("GPL-2.0", "GNU General Public License v2.0"), ("GPL-3.0", "GNU General Public License v3.0"),
    ("LGPL-2.1", "GNU Lesser General Public License v2.1"), ("LGPL-3.0", "GNU Lesser General Public License v3.0"),
    ("AGPL-3.0", "GNU Affero General Public License v3.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
)


def short_notices() -> tuple[tuple[str, str], ...]:
    """The machine-readable line of each licence, and the usual ways to name it in a sentence."""
    found = []
    for licence, name in NAMES:
        ends = ("", "-only", "-or-later") if "GPL" in licence else ("",)
        found += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ends]
        if licence.startswith("CC"):
            found.append((licence, name))
        else:
            found += [(licence, f"{verb} under the {name}") for verb in ("Licensed", "Released", "Distributed")]
    return tuple(found)


#: Wordings that grant or reserve rights, by licence identifier.
WORDINGS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("all-rights-reserved", "All rights reserved."),
)
TEMPLATES = WORDINGS + short_notices()

#: Words that tell licences of otherwise equal wording apart.
TELLING = {"lesser", "affero"}

#: Every template has one of these.
CUES = r"(?i)licen[sc]e|permission|redistribut|rights\W+reserved|free\W+software"
_CUE = re.compile(CUES)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


class LicenseMatcher:
    """Finds the templates that a text contains; ``tolerance`` is the share of a template's words that may differ."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, tolerance: float = 0.1):
        self.tolerance = tolerance
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.templates = []
        for name, wording in templates:
            raw = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed = zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False)
            self.templates.append((name, _WORD.findall(wording.lower()), primed))
        self.reach = int((1 + tolerance) * max(len(wording) for _, wording, _ in self.templates))

    def find(self, text: str) -> Iterator[tuple[str, int, float, list[str]]]:
        """Licence, line number, share of the compressed size saved, and differing words, for each notice."""
        spans = list(_WORD.finditer(text))
        words, starts = [m[0].lower() for m in spans], [m.start() for m in spans]
        end = line = at = 0
        for cue in _CUE.finditer(text):
            k = bisect_right(starts, cue.start()) - 1
            if k < end:
                continue  # within the notice before
            first = max(end, k - self.reach)
            if found := self._best(words[first : k + self.reach + 1], k - first):
                name, saved, a, b, differing = found
                line += text.count("\n", at, starts[first + a])
                at, end = starts[first + a], first + b
                yield name, line, saved, differing

    def _best(self, words: list[str], cue: int) -> tuple[str, float, int, int, list[str]] | None:
        """The template that explains the words best among those that they hold around the word number ``cue``."""
        own = set(words)
        # A word that is missing altogether differs, so most templates need no closer look.
        open_to = [k for k, (_, wording, _) in enumerate(self.templates) if sum(w not in own for w in wording) <= int(self.tolerance * len(wording))]
        for k in sorted(open_to, key=lambda k: -self._saved(words, k)):
            name, wording, _ = self.templates[k]
            if place := self._align(wording, words, cue):
                return name, self._saved(words[place[0] : place[1]], k), *place
        return None

    def _saved(self, words: list[str], template: int) -> float:
        block = " ".join(words).encode()
        return 1 - len(self.templates[template][2].compress(block)) / len(self.plain.compress(block))

    def _align(self, wording: list[str], words: list[str], cue: int) -> tuple[int, int, list[str]] | None:
        """Where the words hold the wording around ``cue``, and which words differ; words with digits or in ``TELLING`` must be the same."""
        allowed = int(self.tolerance * len(wording))
        whole, spans = SequenceMatcher(None, words, wording, autojunk=False), [(0, len(words))]
        while spans:
            low, high = spans.pop()
            seed = whole.find_longest_match(low, high, 0, len(wording))
            if seed.size * (allowed + 1) < len(wording) - allowed:
                continue
            start = max(0, seed.a - seed.b - allowed)
            match = SequenceMatcher(None, words[start : seed.a - seed.b + len(wording) + allowed], wording, autojunk=False)
            same = match.get_matching_blocks()[:-1]
            a, b = start + same[0].a, start + same[-1].a + same[-1].size
            kept = {k for m in same for k in range(start + m.a, start + m.a + m.size)}
            held = {k for m in same for k in range(m.b, m.b + m.size)}
            differing = [words[k] for k in range(a, b) if k not in kept] + [w for k, w in enumerate(wording) if k not in held]
            if a <= cue < b and len(differing) <= allowed and not any(w in TELLING or any(map(str.isdigit, w)) for w in differing):
                return a, b, differing
            spans += [(low, seed.a), (seed.a + seed.size, high)]
        return None


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, tolerance: float = 0.1) -> DataFrame:
    """A row for each licence notice: ``doc_id, license, line, saved, differences``.

    ``line`` counts from 0, ``saved`` is the share of the notice's compressed size that the template explains, and
    ``differences`` are the words that differ from it. Texts without a notice, null or empty, give no row; repeated rows
    give theirs again.
    """
    bound_text_batches(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, tolerance)
        for batch in batches:
            batch = batch.filter(pc.match_substring_regex(batch["text"], CUES))
            rows = [(i, *found) for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True) for found in matcher.find(text)]
            names = ("doc_id", "license", "line", "saved", "differences")
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.list_(pa.string()))
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    return docs.select("doc_id", "text").where("text is not null").mapInArrow(
        scan, "doc_id long, license string, line int, saved double, differences array<string>"
    )


def run_license_scan(spark, raw_dir: str) -> DataFrame:
    """Every licence notice in ``documents``."""
    return scan_licenses(spark.read.parquet(f"{raw_dir}/documents.parquet"))
