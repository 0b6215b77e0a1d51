"""Spelling variants: group words that are one edit apart, under the commonest of them.

One inserted, deleted or replaced letter changes a word's letter counts by at most two in all, so near
words are neighbours in the space of letter counts.  K-d trees over that space are searched for each
pair of lengths: boxes that are too far from a word are left out whole, and what is left is verified
letter by letter.  The top of each tree also deals the words to tasks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlab.llm import words as W
from sevlab.session import cut_lineage, join_lookup

LETTERS = re.compile("[a-zÀ-ÿ]+")
# The axes of the space: 26 plain letters and 64 accented ones.
AXES = np.full(256, -1)
AXES[0x61:0x7B] = np.arange(26)
AXES[0xC0:] = 26 + np.arange(64)
WIDTH = 90

# Words counted in a task before the counts are sent on.
COUNTED = 1 << 19
# The tops of the trees are fitted to so many words, chosen by hash.
FITTED = 1 << 16
# Words in a cell of the top of a tree, about, and vectors in a leaf of the trees within it.
CELL, LEAF = 32768, 64
# Roles of a word in a cell: held there, or seeking near words there, in its own cell or another.
MEMBER, HOME, AWAY = 0, 1, 2
# Longest list of words that is sent to every task, some 30 MB.
SENT = 1 << 18
# Letters of the pairs that are verified at once.
PAIR_BYTES = 1 << 22


def _slip(ident: int | None) -> Callable[[str], str]:
    """Leaves a letter out of about one in 97 words of document ``ident``, always the same."""
    prefix = zlib.crc32(f"{'' if ident is None else ident}:".encode())

    def slipped(word: str) -> str:
        h = zlib.crc32(word.encode(), prefix)
        at = h % len(word)
        return word if h % 97 else word[:at] + word[at + 1 :]

    return slipped


def _count_words(batches: Iterator[pa.RecordBatch], least_letters: int, slips: bool) -> Iterator[pa.RecordBatch]:
    totals: dict[str, int] = defaultdict(int)

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"])
        totals.clear()
        return out

    for batch in batches:
        for ident, text in zip(batch.column(0), batch.column(1), strict=True):
            if not text.is_valid:
                continue
            # Lower-casing bytes leaves all but A to Z as they are.
            found = Counter(LETTERS.findall(text.as_buffer().to_pybytes().lower().decode()))
            change = _slip(ident.as_py()) if slips else str
            for word, n in found.items():
                if len(word) >= least_letters and len(word := change(word)) >= least_letters:
                    totals[word] += n
            if len(totals) >= COUNTED:
                yield flush()
    yield flush()


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3, slips: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each word (``word``, ``n``) of at least ``least_letters`` letters that occurs at least ``least_count`` times.

    Words are runs of A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.  ``slips`` leaves a
    letter out of about every 97th word, chosen by a checksum of document and word: misspellings in
    known places, to measure with.  Null texts have no words."""
    columns = docs.select(W.column(id_column).cast("bigint"), W.column(text_column))
    counts = columns.mapInArrow(lambda b: _count_words(b, least_letters, slips), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of counts for each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    places = np.repeat(np.arange(len(words)), sizes) * WIDTH + AXES[letters]
    return np.bincount(places, minlength=len(words) * WIDTH).reshape(-1, WIDTH).astype(np.int32)


class Split:
    """An inner node of a k-d tree: vectors with at most ``limit`` of letter ``axis`` are ``below``, others ``above``."""

    def __init__(self, axis: int, limit: int, below: object, above: object) -> None:
        self.axis, self.limit, self.below, self.above = axis, limit, below, above


def grow(vectors: np.ndarray, members: np.ndarray, size: int, leaf: Callable[[np.ndarray], object]) -> object:
    """A k-d tree over ``vectors[members]``, cut where it halves them best; ``leaf`` makes its leaves of ``size`` or fewer."""
    if len(members) > size:
        mine = vectors[members]
        limit = np.median(mine, axis=0).astype(np.int64)
        best = None
        for lower in (0, 1):  # the median itself may lie on either side
            share = np.abs((mine <= limit - lower).mean(axis=0) - 0.5)
            axis = int(share.argmin())
            if share[axis] < 0.5 and (best is None or share[axis] < best[0]):
                best = share[axis], axis, int(limit[axis]) - lower
        if best:
            low = mine[:, best[1]] <= best[2]
            return Split(best[1], best[2], grow(vectors, members[low], size, leaf), grow(vectors, members[~low], size, leaf))
    return leaf(members)


def reach(node: object, vectors: np.ndarray, radius: int) -> Iterator[tuple[object, np.ndarray]]:
    """Each leaf of the tree with the numbers of the ``vectors`` whose distance (L1) to its box is at most ``radius``."""
    everywhere = (0, 1 << 30)
    by_axis = np.asfortranarray(vectors)
    todo = [(node, np.arange(len(vectors)), np.zeros(len(vectors), np.int32), {})]
    while todo:
        node, rows, far, box = todo.pop()
        if not len(rows):
            continue
        if not isinstance(node, Split):
            yield node, rows
            continue
        value = by_axis[:, node.axis][rows]
        low, high = box.get(node.axis, everywhere)
        if node.axis in box:
            far = far - np.maximum(np.maximum(low - value, value - high), 0)
        for child, side in ((node.below, (low, node.limit)), (node.above, (node.limit + 1, high))):
            total = far + np.maximum(np.maximum(side[0] - value, value - side[1]), 0)
            near = np.flatnonzero(total <= radius)
            todo.append((child, rows[near], total[near], box | {node.axis: side}))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For rows of letters, whether replacing one letter, or adding one to ``short``, makes ``short`` into ``long``."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= short.shape[1]


def _deal(batches: Iterator[pa.RecordBatch], tops: dict[int, object], cells: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Each word once as a member of its own cell, and as a seeker in all cells that may hold near words of its length or one more.

    Of two cells of one length, only the words of the first seek in the other.  ``cells`` names crowded
    cells and into how many their members are dealt; seekers go to each."""
    for batch in batches:
        words = np.array(batch.column("word").to_pylist(), object)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            mine = words[lengths == length]
            vectors = letter_counts(mine.tolist())
            home = np.zeros(len(mine), np.int64)
            for cell, rows in reach(tops[length], vectors, 0):
                home[rows] = cell
                share = np.fromiter((zlib.crc32(w.encode()) for w in mine[rows]), np.int64, len(rows)) % cells.get(cell, 1)
                for one in np.unique(share):
                    yield _dealt(cell, one, MEMBER, mine[rows][share == one])
            for longer in (0, 1):
                for cell, rows in reach(tops[length + longer], vectors, 2 - longer) if length + longer in tops else ():
                    for role, some in ((HOME, home[rows] == cell), (AWAY, (home[rows] < cell) | (longer == 1))):
                        for share in range(cells.get(cell, 1) if some.any() else 0):
                            yield _dealt(cell, share, role, mine[rows[some]])


def _dealt(cell: int, share: int, role: int, words: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(words), x, kind)) for x, kind in ((cell, np.int64), (share, np.int32), (role, np.int32))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.string())], ["cell", "share", "role", "word"])


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


class Cell:
    """Words of one length in a k-d tree over their letter counts."""

    def __init__(self, words: list[str]) -> None:
        self.words, self.size = words, len(words[0])
        self.letters = _letters(words, self.size)
        counts = letter_counts(words)
        self.used = np.flatnonzero(counts.any(axis=0))
        squares = (counts * counts).sum(axis=1)
        # Times a seeker's row this gives the squared distance, turned negative.
        rows = np.column_stack([2 * counts[:, self.used], -squares, np.full(len(words), -1)]).astype(np.float32)
        self.tree = grow(counts, np.arange(len(words)), LEAF, lambda members: (members, rows[members].T.copy()))

    def near(self, seekers: list[str], home: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a seeker and a word of the cell one edit apart; where this cell is the seekers' ``home``, only those in order."""
        for longer in (0, 1):
            mine = [w for w in seekers if len(w) == self.size - longer]
            letters, counts = _letters(mine, self.size - longer), letter_counts(mine)
            rows = np.column_stack([counts[:, self.used], np.ones(len(mine)), (counts * counts).sum(axis=1)]).astype(np.float32)
            for (leaf, columns), found in reach(self.tree, counts, 2 - longer):
                # Counts that differ by one in each of so many places, and nowhere else, have this squared distance.
                pairs = np.flatnonzero(rows[found] @ columns == longer - 2)
                step = max(1, PAIR_BYTES // self.size)
                for at in range(0, len(pairs), step):
                    i, j = np.divmod(pairs[at : at + step], len(leaf))
                    one, other = found[i], leaf[j]
                    good = one_edit(letters[one], self.letters[other])
                    for x, y in zip(one[good].tolist(), other[good].tolist(), strict=True):
                        if not home or mine[x] < self.words[y]:
                            yield mine[x], self.words[y]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by cell and share, members first; seekers are taken a batch at a time."""
    place, members, cell = None, [], None
    for batch in batches:
        cells, shares, roles = (batch.column(c).to_numpy() for c in ("cell", "share", "role"))
        words = batch.column("word").to_pylist()
        cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(shares) != 0) | (np.diff(roles) != 0)) + 1
        pairs: list[tuple[str, str]] = []
        for start, end in zip([0, *cuts], [*cuts, len(words)], strict=True):
            if start == end:
                continue
            here = cells[start], shares[start]
            if here != place:
                place, members, cell = here, [], None
            if roles[start] == MEMBER:
                members += words[start:end]
            elif members:
                cell = cell or Cell(members)
                pairs += cell.near(words[start:end], roles[start] == HOME)
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], ["a", "b"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of all words of ``words`` (``word``, distinct) that are one edit apart, each pair once."""
    sizes = {r.length: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, FITTED / max(sum(sizes.values()), 1))
    chosen = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("word")
    fitted = defaultdict(list)
    for row in chosen.toLocalIterator():
        fitted[len(row.word)].append(row.word)
    tops, number = {}, iter(range(1 << 62))
    for length in sizes:
        mine = fitted[length]
        tops[length] = grow(letter_counts(mine), np.arange(len(mine)), max(1, int(CELL * share)), lambda m: next(number))
    deal = lambda cells: words.select("word").mapInArrow(lambda b: _deal(b, tops, cells), "cell bigint, share int, role int, word string")
    crowded = deal({}).filter(F.col("role") == MEMBER).groupBy("cell").count().filter(F.col("count") > 2 * CELL).collect()
    dealt = deal({r.cell: -(-r["count"] // CELL) for r in crowded})
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small rows, but much work each
    return dealt.repartition(tasks, "cell", "share").sortWithinPartitions("cell", "share", "role").mapInArrow(_search, "a string, b string")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) with ``root``, where the chain of forms that starts at the word ends.

    Each round doubles the length of the steps, so chains of thousands take a dozen rounds."""
    roots = cut_lineage(forms.select("word", "form", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = join_lookup(roots, onward, ["root"], row_limit=SENT)
        roots = cut_lineage(moved.select("word", "form", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word (``word``, ``n``) with the commoner spelling next to it and the last one of that chain.

    Two words are near if they differ by one inserted, deleted or replaced letter.  Adds ``n_near``,
    ``form`` (the near word with the largest ``n``, ties going to the first in code-point order, if it occurs at least
    ``times`` as often, else null), ``form_n`` and ``root`` (the word itself if it has no form).  Words
    must be distinct, of the letters that ``count_words`` takes."""
    words = cut_lineage(words.select("word", "n"), "words")
    pairs = cut_lineage(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))
    counted = join_lookup(both, words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), ["near"], "inner", SENT)
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    kept = F.col("best.n") <= -times * F.col("n")
    found = cut_lineage(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(kept, F.col("best.near")).alias("form"), F.when(kept, -F.col("best.n")).alias("form_n")
        ),
        "forms",
    )
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
