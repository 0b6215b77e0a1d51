"""Secret scans: find keys, tokens and hard-to-guess passwords in texts.

Fixed patterns find assignments, access keys and long hexadecimal runs.  All other
values in credential contexts are judged by how many guesses they would take: the
cheapest way to put them together from words, dates, repeats, keyboard walks and
single characters.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sevlab.llm import words as W

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = W.byte_table((0x30, 0x39), (0x61, 0x66))
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

# What announces a credential, also at the end of a longer name such as DB_PASS or dbPass.  The value
# is judged by its guess cost.  After "Bearer" alone it must not look like a word.
CONTEXT = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api[_-]?key)"""
    r"""|(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:pwd|pass|passphrase|passcode|pin|credentials?|auth|bearer|(?:private|access|signing|secret)[_-]?key))"""
    r"""["']?\x20*[:=]\x20*["']?"""
    r"""|(?i:authorization["']?\x20*[:=]\x20*["']?(?:(?:bearer|basic|token)\x20+)?)"""
    r"""|(?<![A-Za-z])(?i:bearer)\x20+(?=\S*(?:[0-9]|[a-z][A-Z]))""",
    re.ASCII,
)
# Up to the closing quote, or else up to white space, punctuation or the next parameter of an address.
VALUE = re.compile(r"""(?<=")[^\s"]+(?=")|(?<=')[^\s']+(?=')|(?:[^\s"'<>,;&]|&(?![\w.-]+=))*[^\s"'<>,;&)\]}`]""", re.ASCII)
SEPARATOR = re.compile("[:=]")

# Common words in passwords, most frequent first.
COMMON = (
    "password admin welcome love qwerty monkey dragon master letmein login princess sunshine football baseball shadow "
    "summer winter spring autumn secret hello freedom whatever trust hunter killer soccer hockey george andrew "
    "michael jordan daniel thomas jessica charlie pepper ginger cookie banana orange purple silver golden flower "
    "computer internet google system server test guest user root changeme default example private token access"
).split()
RANKS = {word: rank for rank, word in enumerate(COMMON, 1)}
LONGEST = max(map(len, COMMON))
LOOKALIKE = str.maketrans("@013457$", "aoieasts")
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
WALKS = {line[i:j] for row in KEYBOARD for line in (row, row[::-1]) for i in range(len(line)) for j in range(i + 3, len(line) + 1)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d", re.ASCII)
DATE_BITS = {4: 7.0, 6: 10.5, 7: 10.5}
WALK_BITS = math.log2(len(WALKS))
SEGMENT_BITS = 1.0  # for each segment: an attacker has to guess where it ends


def _character_bits(c: str) -> float:
    return math.log2(10 if c.isdigit() else 26 if c.islower() else 52 if c.isalpha() else 95)


def guess_bits(value: str) -> float:
    """Base-2 logarithm of the guesses for the cheapest segmentation of ``value``."""
    low = value.lower() if len(value.lower()) == len(value) else value
    plain = low.translate(LOOKALIKE)
    best = [0.0] + [math.inf] * len(value)

    def offer(start: int, end: int, bits: float) -> None:
        best[end] = min(best[end], best[start] + bits + SEGMENT_BITS)

    run = 1  # characters before and at i that repeat the one at i
    for i, c in enumerate(value):
        best[i + 1] = min(best[i + 1], best[i] + _character_bits(c))
        run = run + 1 if i and value[i - 1] == c else 1
        if run >= 3:
            offer(i + 1 - run, i + 1, _character_bits(c) + math.log2(run))
        for size in range(3, min(LONGEST, len(value) - i) + 1):
            for text, twist in ((low, 0.0), (plain, 1.0)):
                if text[i : i + size] in RANKS:
                    capitals = sum(x.isupper() for x in value[i : i + size])
                    offer(i, i + size, math.log2(RANKS[text[i : i + size]]) + twist + min(capitals, size - capitals))
            if low[i : i + size] in WALKS:
                offer(i, i + size, WALK_BITS)
        if date := DATE.match(value, i):
            offer(i, date.end(), DATE_BITS.get(date.end() - i, 15.5))
    return best[-1]


def _spans(text: str, least_bits: float) -> list[tuple[int, int, int, str]]:
    """(start, order of the kind, end, kind) of all finds but hexadecimal runs."""
    found = []
    if SEPARATOR.search(text):
        found += [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    starts, ends = [x[0] for x in found], [x[2] for x in found]
    done = 0  # end of the last value that was found or lies in an assignment
    for m in CONTEXT.finditer(text):
        value = VALUE.match(text, m.end()) if m.end() >= done else None
        if not value:
            continue
        before = bisect_right(starts, value.start())
        covered = before and ends[before - 1] >= value.end()
        if not covered and guess_bits(value[0]) >= least_bits:
            found.append((value.start(), 3, value.end(), "guess"))
            covered = True
        if covered:
            done = value.end()
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found


def _scan(batch: pa.RecordBatch, text: str, least_bits: float) -> list[pa.Array]:
    lists = []
    for at, data, offsets in W.text_chunks(batch.column(text)):
        runs = W.find_words(data, offsets, HEX)
        long = np.flatnonzero(runs.ends - runs.starts >= LEAST_HEX)
        owner = np.searchsorted(runs.first, long, side="right") - 1
        hexes: dict[int, list] = {}
        for t, start, end in zip(owner.tolist(), runs.starts[long].tolist(), runs.ends[long].tolist(), strict=True):
            hexes.setdefault(t, []).append((start, end))
        for t, value in enumerate(batch.column(text).slice(at, len(offsets) - 1).to_pylist()):
            found = _spans(value, least_bits) if value else []
            place, points = int(offsets[t]), 0
            for start, end in hexes.get(t, ()):
                points += int(np.count_nonzero((data[place:start] & 0xC0) != 0x80))
                found.append((points, 2, points + end - start, "hex"))
                place, points = end, points + end - start
            lists.append([{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)])
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return [pa.array(lists, pa.list_(span))]


def find_secrets(docs: DataFrame, least_bits: float = 40.0, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive, in code points) of each find.

    Kinds are assign, access, hex and guess: a value in a credential context that no
    assign span covers whole and that takes at least 2 ** ``least_bits`` guesses.  Spans are sorted by start, then in this
    order of kinds.  A null or empty text has none."""
    return W.add_columns(docs, lambda b: _scan(b, text_column, least_bits), "secrets array<struct<kind:string,start:bigint,end:bigint>>")
