"""License scans: find licence notices in texts.

Overlapping windows as long as a template are summed up by MinHash values; bands of
them retrieve templates, whose shingles are then looked for in the window itself.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sevlab.llm import words as W

class Notice(NamedTuple):
    """A licence's notice.  Texts must hold each phrase of ``telling``, which sets it apart from similar ones."""

    name: str
    text: str
    telling: tuple[str, ...] = ()


def _gnu_notices() -> list[Notice]:
    licenses = [
        ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ]
    forms = [
        ("This work is licensed under the GNU {} Public License, version {}.", "version {}"),
        ("licensed under the GNU {} Public License, version {}", "version {}"),
        ("licensed under the GNU {} Public License v{}", "v{}"),
        ("under the terms of the GNU {} Public License version {} as published by the Free Software Foundation", "version {}"),
        ("it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.", "version {}"),
    ]
    return [Notice(name, text.format(kind, version), (f"GNU {kind} Public", told.format(version))) for name, kind, version in licenses for text, told in forms]


def _creative_commons_notices() -> list[Notice]:
    notices = []
    for code, terms in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            notices.append(Notice(f"CC-{code}-{version}", f"Licensed under CC {code} {version}.", (f"CC {code} {version}",)))
            notices.append(Notice(f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {terms} {version} {scope} License.", (f"Commons {terms} {version}",)))
    return notices


# Notices as they stand in files and at the foot of texts.
NOTICES = tuple(Notice(*notice) for notice in (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", ("apache",)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", ("GNU General Public", "version 3")),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ("GNU General Public", "version 3")),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("2.0",)),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", ("1.1",)),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Released under the ISC License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0", ("v1.0",)),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0", ("v2.0",)),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0", ("License 2.0",)),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("CC0-1.0", "licensed under CC0 1.0 Universal"),
    *_gnu_notices(),
    *_creative_commons_notices(),
))

SHINGLE = 5
LEAST_CONTAINED = 0.8
# A window may miss an eighth of a notice at each end of its stride and a fifth of its shingles
# may differ, so true pairs have a Jaccard similarity of at least about a half.
LEAST_SIMILAR = 0.5
ROWS, MISS_RATE = 2, 1e-6
BANDS = math.ceil(math.log(MISS_RATE) / math.log(1 - LEAST_SIMILAR**ROWS))
SEEDS = W.mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64))


class Templates(NamedTuple):
    """Templates of one length in words: number, shingles, band values and telling phrases (as word hashes) of each."""

    size: int
    numbers: np.ndarray
    shingles: list[np.ndarray]
    bands: np.ndarray
    telling: list[list[np.ndarray]]


class Find(NamedTuple):
    """Words start to end of a text hold a notice; ``score`` is how many more of its shingles they hold than lack."""

    score: int
    start: int
    end: int
    name: str


def _shingles(texts: pa.Array) -> list[tuple[int, np.ndarray, W.Words, np.ndarray]]:
    for at, data, offsets in W.text_chunks(texts):
        words = W.find_words(W.LOWER[data], offsets, W.LETTERS_AND_DIGITS)
        starts = np.arange(len(words.starts) + 1)
        hashes = W.hash_words(words)
        yield at, hashes, words, W.hash_spans(hashes, starts[:-1], np.minimum(starts[:-1] + SHINGLE, len(hashes)))


def _band_values(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of each band of MinHash values, for the groups of shingles that start at ``first``."""
    values = np.empty((len(first), BANDS), np.uint64)
    for band in range(BANDS):
        rows = [np.minimum.reduceat(W.mix(shingles ^ SEEDS[band * ROWS + r]), first) for r in range(ROWS)]
        values[:, band] = W.mix(sum((row * SEEDS[r] for r, row in enumerate(rows)), np.uint64(band)))
    return values


def _phrase(text: str) -> np.ndarray:
    return next(_shingles(pa.array([text])))[1]


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    return len(words) >= len(phrase) and bool((np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


def build_templates(notices: tuple[Notice, ...] = NOTICES) -> list[Templates]:
    """Band values of all notices, grouped by length.  Each must have at least five words."""
    by_size: dict[int, list] = {}
    for _, _, words, shingles in _shingles(pa.array([notice.text for notice in notices])):
        for n, (start, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if end - start < SHINGLE:
                raise ValueError(f"a notice needs {SHINGLE} words: {notices[n]}")
            by_size.setdefault(int(end - start), []).append((n, shingles[start : end - SHINGLE + 1]))
    return [
        Templates(
            size, np.array([n for n, _ in some]), [np.unique(s) for _, s in some], np.concatenate([_band_values(s, np.array([0])) for _, s in some]),
            [[_phrase(p) for p in notices[n].telling] for n, _ in some],
        )
        for size, some in sorted(by_size.items())
    ]


def _matches(templates: Templates, words: W.Words, hashes: np.ndarray, shingles: np.ndarray, common: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(text, notice, score, first word, end) of all windows that hold enough of a notice.  ``common``:
    places of shingles that any notice has; other windows share no MinHash value with one."""
    stride = max(1, templates.size // 8)
    text = np.searchsorted(words.first, common, side="right") - 1
    within = common - words.first[text]
    begins = []
    for back in range(0, templates.size - SHINGLE + stride, stride):  # windows over each such place
        begin = np.maximum(within - back, 0) // stride * stride
        begins.append(words.first[text] + begin)
    begin = np.unique(np.concatenate(begins))
    text = np.searchsorted(words.first, begin, side="right") - 1
    end = np.minimum(begin + templates.size + stride - 1, words.first[text + 1])
    full = end - begin >= SHINGLE
    begin, end, text = begin[full], end[full], text[full]
    if not len(begin):
        return []
    sizes = end - begin - SHINGLE + 1
    first = np.cumsum(sizes) - sizes
    inside = shingles[np.arange(int(sizes.sum())) - np.repeat(first, sizes) + np.repeat(begin, sizes)]
    bands, out = _band_values(inside, first), []
    for number, own, values, telling in zip(templates.numbers.tolist(), templates.shingles, templates.bands, templates.telling, strict=True):
        for w in np.flatnonzero((bands == values).any(axis=1)).tolist():
            window = inside[first[w] : first[w] + sizes[w]]
            held = np.isin(window, own)
            count = len(np.unique(window[held]))
            if count >= LEAST_CONTAINED * len(own) and all(_holds(hashes[begin[w] : end[w]], phrase) for phrase in telling):
                places = np.flatnonzero(held)
                out.append((int(text[w]), number, 2 * count - len(own), int(begin[w] + places[0]), int(begin[w] + places[-1] + SHINGLE)))
    return out


def _settle(finds: list[Find]) -> list[dict]:
    """One licence for each place: the best find stays where those of several licences overlap.  Finds of one licence are merged."""
    spans: list[list] = []  # start, end, name; apart from each other and in order
    for find in sorted(set(finds), key=lambda f: (-f.score, f)):
        low = bisect_right(spans, find.start, key=lambda s: s[1])
        high = bisect_left(spans, find.end, key=lambda s: s[0])
        if all(s[2] == find.name for s in spans[low:high]):
            spans[low:high] = [[min([find.start, *[s[0] for s in spans[low:high]]]), max([find.end, *[s[1] for s in spans[low:high]]]), find.name]]
    merged: list[dict] = []
    last: dict[str, dict] = {}
    for start, end, name in spans:
        if name in last and start <= last[name]["end"]:
            last[name]["end"] = end
        else:
            last[name] = {"license": name, "start": start, "end": end}
            merged.append(last[name])
    return sorted(merged, key=lambda m: (m["license"], m["start"]))


def _scan(batch: pa.RecordBatch, text: str, templates: list[Templates], names: list[str]) -> list[pa.Array]:
    known = np.unique(np.concatenate([s for t in templates for s in t.shingles]))
    table = np.zeros(1 << 16, bool)  # most shingles fail this quick look at their top bits
    table[known >> np.uint64(48)] = True
    lists: list[list[dict]] = []
    for _, hashes, words, shingles in _shingles(batch.column(text)):
        maybe = np.flatnonzero(table[shingles >> np.uint64(48)])
        common = maybe[np.isin(shingles[maybe], known)]
        found: list[list[Find]] = [[] for _ in range(len(words.first) - 1)]
        for t in templates if len(common) else []:
            for owner, number, score, start, end in _matches(t, words, hashes, shingles, common):
                found[owner].append(Find(score, start - int(words.first[owner]), end - int(words.first[owner]), names[number]))
        lists += [_settle(finds) for finds in found]
    return [pa.array(lists, pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]


def find_licenses(docs: DataFrame, notices: tuple[tuple, ...] = NOTICES, text_column: str = "text") -> DataFrame:
    """``docs`` with ``licenses``: name and word range (end exclusive) of each licence notice.

    Words are runs of letters, digits and non-ASCII characters, lower-cased from A to Z.
    A notice is found where a window holds at least 80 % of its five-word shingles and the
    phrases that tell it from others, such as its version.  Where notices of several licences
    overlap, the best find stays; those of one licence are merged; a null or empty text has none."""
    notices = tuple(Notice(*notice) for notice in notices)
    templates, names = build_templates(notices), [notice.name for notice in notices]
    return W.add_columns(docs, lambda b: _scan(b, text_column, templates, names), "licenses array<struct<license:string,start:bigint,end:bigint>>")
