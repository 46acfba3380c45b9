"""A run-length compressed index of many short texts, and strings that documents share found through it.

The index is the Burrows-Wheeler transform of all its texts, kept as runs of
equal symbols with the text position sampled at both ends of every run. A text
is streamed through it from its last byte to its first: each step either
follows the transform or jumps to the nearest run of the wanted symbol, and
yields the longest match that starts there.

To index a corpus of any size, texts are cut into pieces around anchors, the
smallest hash among the short grams of a window. Equal windows have equal
anchors, so the pieces of one anchor can be indexed apart from all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelkit.llm.repeats import Units, anchors, byte_units, heads, repeated_cells, seems_repeated
from panelkit.sources.sinks import write_and_read

WINDOW = 50
UNITS = Units(byte_units, gram=24, window=WINDOW)
# Windows in a piece at most: one anchor cannot reach over more, except in periodic text, which is cut.
REACH = WINDOW - UNITS.gram + 1
# Distinct pieces that a task holds before it sends them on; each takes at most REACH + WINDOW bytes.
HELD = 100_000
# Distinct pieces in one index, and of one anchor; the windows of an anchor with more are compared by a plain grouping.
BLOCK, CROWDED = 4_000, 10_000
# Pieces taken in at a time, so that an index outgrows neither limit by more.
STEP = 1_000


def _ranked(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of the values of ``key`` (of so many bits), and the places of the values in order, equal ones by place.

    Only the value 0 gets rank 0.
    """
    own = int(key.size).bit_length()
    if bits + own <= 64:  # sorting values that carry their place is several times as fast as sorting places
        ordered = np.sort(key.ravel() << np.uint64(own) | np.arange(key.size, dtype=np.uint64))
        order, ordered = (ordered & np.uint64((1 << own) - 1)).astype(np.int64), ordered >> np.uint64(own)
    else:
        order = np.argsort(key, axis=None, kind="stable")
        ordered = key.ravel()[order]
    steps = np.empty(len(order), np.int64)
    steps[:1], steps[1:] = ordered[:1] > 0, ordered[1:] != ordered[:-1]
    out = np.empty(len(order), np.uint64)
    out[order] = np.cumsum(steps)
    return out.reshape(key.shape), order


def _ahead(values: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` columns further on, 0 beyond the last column."""
    out = np.zeros_like(values)
    if step < values.shape[1]:
        out[:, :-step] = values[:, step:]
    return out


@dataclass(frozen=True)
class RunLengthIndex:
    """The transform of the rows of ``texts`` as runs, with samples, and the classes of equal windows.

    A byte is the symbol one above its value; 0 stands behind the end of a text.
    """

    texts: np.ndarray
    starts: np.ndarray  # first row of each run
    ends: np.ndarray  # last row of each run
    follow: np.ndarray  # where the first row of each run leads one symbol further left
    entered: np.ndarray  # the run that holds this row
    places: np.ndarray  # runs by symbol and position, as symbol * number of runs + run
    symbols: np.ndarray
    first_place: np.ndarray  # text position sampled at the first and last row of each run
    last_place: np.ndarray
    classes: np.ndarray  # first row of each stretch of suffixes that begin with the same window

    @classmethod
    def build(cls, texts: np.ndarray, lengths: np.ndarray, window: int) -> tuple[RunLengthIndex, np.ndarray]:
        """The index, and the text (row of ``texts``) behind each of its rows."""
        inside = np.arange(texts.shape[1]) < lengths[:, None]
        texts = np.pad(np.where(inside, texts.astype(np.uint16) + np.uint16(1), np.uint16(0)), ((0, 0), (0, 1)))
        width, own = texts.shape[1], int(texts.size).bit_length()
        # Numbering only the symbols that occur lets the first sort compare as many of them as fit one value.
        codes = np.cumsum(np.append(False, np.bincount(texts.ravel(), minlength=2)[1:] > 0)).astype(np.uint64)
        bits = int(codes[-1]).bit_length()
        reach, coded = min(max((64 - own) // bits, 1), window - 1), codes[texts]
        key = coded
        for i in range(1, reach):
            key = key << np.uint64(bits) | _ahead(coded, i)
        ranks, order = _ranked(key, bits * reach)
        halves = None
        while reach < width or halves is None:
            if 2 * reach >= window and halves is None:  # two overlapping ranks tell windows apart
                halves = ranks << np.uint64(own) | _ahead(ranks, window - reach)
            ranks, order = _ranked(ranks << np.uint64(own) | _ahead(ranks, reach), 2 * own)
            reach *= 2
        left = (lengths[:, None] - np.arange(width)).ravel()
        at = order[left[order] >= 0]
        before = np.where(at % width > 0, texts.ravel()[at - 1].astype(np.int64), 0)
        starts = heads(before)
        ends = np.append(starts[1:], len(at)) - 1
        symbols, sizes = before[starts], ends - starts + 1
        by_symbol = np.argsort(symbols, kind="stable")
        follow = np.empty(len(starts), np.int64)
        follow[by_symbol] = np.cumsum(sizes[by_symbol]) - sizes[by_symbol]
        group = np.where(left[at] >= window, halves.ravel()[at].astype(np.int64), -1 - np.arange(len(at)))
        index = cls(texts, starts, ends, follow, np.searchsorted(starts, follow, "right") - 1, symbols[by_symbol] * len(starts) + by_symbol, symbols,
                    at[starts], at[ends], heads(group))
        return index, at // width

    def common(self, places: np.ndarray, others: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at two places each, ``most`` at most."""
        reach, flat = np.arange(int(most.max(initial=0))), self.texts.ravel()
        last = len(flat) - 1
        differ = (flat[np.minimum(places[:, None] + reach, last)] != flat[np.minimum(others[:, None] + reach, last)])
        differ |= reach >= most[:, None]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), most) if len(reach) else np.zeros(len(places), int)

    def matches(self, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Stream the texts through the index: ``text, start, index row, match length`` for one start of each at a time."""
        width, runs = self.texts.shape[1], len(self.starts)
        text = np.arange(len(lengths))
        row, run, length = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        place = np.full(len(text), self.first_place[0])
        for step in range(int(lengths.max(initial=0))):
            going = lengths[text] > step
            if not going.all():
                text, row, run, place, length = text[going], row[going], run[going], place[going], length[going]
            start = lengths[text] - 1 - step
            wanted = self.texts[text, start].astype(np.int64)
            away = np.flatnonzero(self.symbols[run] != wanted)
            if len(away):
                own, here = text[away] * width + start[away] + 1, length[away]
                near = np.searchsorted(self.places, wanted[away] * runs + run[away])
                above, below = self.places[np.maximum(near - 1, 0)], self.places[np.minimum(near, runs - 1)]
                fits_above = (near > 0) & (above // runs == wanted[away])
                fits_below = (near < runs) & (below // runs == wanted[away])
                above, below = above % runs, below % runs
                up = np.where(fits_above, self.common(self.last_place[above], own, here), -1)
                down = np.where(fits_below, self.common(self.first_place[below], own, here), -1)
                higher = up >= down
                run[away] = np.where(higher, above, below)
                row[away] = np.where(higher, self.ends[above], self.starts[below])
                place[away] = np.where(higher, self.last_place[above], self.first_place[below])
                length[away] = np.maximum(up, down)
            row, place, length = self.follow[run] + row - self.starts[run], place - 1, length + 1
            run = self.entered[run]  # mostly the right one: rows that stand together stay together
            beyond = np.flatnonzero(row > self.ends[run])
            run[beyond] = np.searchsorted(self.starts, row[beyond], "right") - 1
            yield text, start, row, length


def earliest_holders(pieces: list[bytes], holders: np.ndarray) -> np.ndarray:
    """For each piece and each window in it, the smallest holder of a piece with that window."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    width = int(lengths.max())
    texts = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
    index, owner = RunLengthIndex.build(texts, lengths, WINDOW)
    least = np.repeat(np.minimum.reduceat(holders[owner], index.classes), np.diff(np.append(index.classes, len(owner))))
    out = np.full((len(pieces), width - WINDOW + 1), np.iinfo(np.int64).max)
    for text, start, row, length in index.matches(lengths):
        long = length >= WINDOW
        out[text[long], start[long]] = least[row[long]]
    return out


PIECES = pa.schema([("anchor", pa.int64()), ("piece", pa.binary()), ("first", pa.int64()), ("last", pa.int64())])
PLACES = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("at", pa.int32()), ("anchor", pa.int64()),
                    ("digest", pa.int64())])
# ``window`` is set where one task could not compare all pieces of an anchor; ``first`` and ``last`` are the piece's then.
FOUND = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()),
                   ("first", pa.int64()), ("last", pa.int64()), ("window", pa.binary())])
NOBODY = np.iinfo(np.int64).max


def cut_points(text: bytes, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor of every piece of a text whose anchor the sketch takes for repeated."""
    anchor = anchors(UNITS.cut(text), UNITS.gram, WINDOW)
    first = heads(anchor)
    if not len(first):
        return first, first, anchor
    size = np.diff(np.append(first, len(anchor)))
    chosen = seems_repeated(anchor[first], bits)
    first, size = first[chosen], size[chosen]
    parts = -(-size // REACH)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + part * REACH
    stop = np.minimum(start + REACH, np.repeat(first + size, parts)) + WINDOW - 1
    return start, stop, anchor[start].view(np.int64)


def digests(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, pieces), np.uint64, len(pieces)).view(np.int64)


def _pieces(sketch):
    """Partition function: documents to their distinct pieces, each with its smallest and largest holder.

    A piece that many documents of a task hold leaves the task once for every
    ``HELD`` pieces, so a passage found everywhere does not crowd the shuffle.
    """

    def flush(held: dict) -> Iterator[pa.RecordBatch]:
        rows = iter(held.items())
        while part := list(islice(rows, BLOCK)):
            piece, found = zip(*part)
            anchor, first, last = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(piece, pa.binary()),
                                              pa.array(first, pa.int64()), pa.array(last, pa.int64())], schema=PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held = sketch.value, {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(2).cast(pa.binary())):
                text = text.as_py() or b""
                for start, stop, anchor in zip(*(x.tolist() for x in cut_points(text, bits))):
                    piece = text[start:stop]
                    _, first, last = held.get(piece, (anchor, doc_id, doc_id))
                    held[piece] = anchor, min(first, doc_id), max(last, doc_id)
                if len(held) >= HELD:
                    yield from flush(held)
                    held = {}
        yield from flush(held)

    return run


def _places(sketch):
    """Partition function: documents to where their pieces start, each piece as its checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2).cast(pa.binary())):
                text = text.as_py() or b""
                start, stop, anchor = cut_points(text, sketch.value)
                if len(start):
                    row = pa.array(np.full(len(start), i))
                    digest = digests([text[a:b] for a, b in zip(start.tolist(), stop.tolist())])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row),
                                                      pa.array(start, pa.int32()), pa.array(anchor), pa.array(digest)],
                                                     schema=PLACES)

    return run


def held_earlier(block: pa.Table) -> pa.RecordBatch:
    """The windows in a block of whole anchors that a document before the last holder of their piece holds."""
    anchor, first, last = (block[c].to_numpy() for c in ("anchor", "first", "last"))
    begins = heads(anchor)
    sizes = np.diff(np.append(begins, len(anchor)))
    at = np.flatnonzero(np.repeat(np.minimum.reduceat(first, begins) < np.maximum.reduceat(last, begins), sizes))
    if not len(at):
        return pa.RecordBatch.from_pylist([], FOUND)
    pieces = block["piece"].take(pa.array(at)).to_pylist()
    least = earliest_holders(pieces, first[at])
    least[least >= last[at][:, None]] = NOBODY
    edge = np.full((len(at), 1), NOBODY)
    padded = np.hstack((edge, least, edge))
    piece, start = np.nonzero(np.diff(padded, axis=1))
    stop = np.append(start[1:], 0)
    real = padded[piece, start + 1] < NOBODY
    piece, start, stop = piece[real], start[real], stop[real]
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor[at][piece]), pa.array(digests(pieces)[piece]), pa.array(start, pa.int32()),
         pa.array(stop, pa.int32()), pa.array(least[piece, start]), pa.array(last[at][piece]),
         pa.nulls(len(piece), pa.binary())], schema=FOUND)


def single_windows(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Every window of the pieces in ``block``, to be compared by a grouping."""
    for batch in block.to_batches(max_chunksize=BLOCK):
        digest = digests(batch["piece"].to_pylist()).tolist()
        yield pa.RecordBatch.from_pylist(
            [{"anchor": r["anchor"], "digest": d, "start": i, "stop": i + 1, "first": r["first"], "last": r["last"],
              "window": r["piece"][i:i + WINDOW]}
             for r, d in zip(batch.to_pylist(), digest) for i in range(len(r["piece"]) - WINDOW + 1)], FOUND)


def _search(crowded: int):
    """Partition function: pieces sorted by anchor to the windows in them that an earlier document holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowd = PIECES.empty_table(), None
        for batch in (b.slice(i, STEP) for b in batches for i in range(0, len(b), STEP)):
            held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(PIECES)])
            if crowd is not None:  # the rest of an anchor that has overflowed
                rest = int(np.searchsorted(held["anchor"].to_numpy(), crowd, "right"))
                yield from single_windows(held.slice(0, rest))
                held = held.slice(rest)
            if len(held) < min(BLOCK, crowded):
                continue
            begin = int(heads(held["anchor"].to_numpy())[-1])  # the last anchor may go on in the next batch
            if begin:
                yield held_earlier(held.slice(0, begin))
            held = held.slice(begin).combine_chunks()
            if len(held) >= crowded:
                crowd = held["anchor"][0].as_py()
                yield from single_windows(held)
                held = PIECES.empty_table()
        if len(held):
            yield held_earlier(held)

    return run


def shared_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, spans``: where strings of 50 bytes begin that also begin in a document with a smaller id.

    ``docs`` has an integer ``doc_id``, ``copy`` (a checksum that tells rows
    with the same id apart) and ``text``. A span holds the first start and the
    one after the last. Documents without such strings have no row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "copy", "text").filter(F.col("doc_id").isNotNull())
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, UNITS))
    texts = (docs.mapInArrow(_pieces(sketch), from_arrow_schema(PIECES)).repartition("anchor").groupBy("anchor", "piece")
             .agg(F.min("first").alias("first"), F.max("last").alias("last")).sortWithinPartitions("anchor"))
    found = write_and_read(texts.mapInArrow(_search(CROWDED), from_arrow_schema(FOUND)), "strings_held_earlier")
    windows = found.filter(F.col("window").isNotNull())
    least = windows.groupBy("window").agg(F.min("first").alias("least"))
    regrouped = (windows.join(least, "window").filter(F.col("least") < F.col("last"))
                 .select("anchor", "digest", "start", "stop", F.col("least").alias("first")))
    known = found.filter(F.col("window").isNull()).select(*regrouped.columns).unionByName(regrouped)
    places = docs.mapInArrow(_places(sketch), from_arrow_schema(PLACES))
    return (places.join(known, ["anchor", "digest"]).filter(F.col("first") < F.col("doc_id"))
            .groupBy("doc_id", "copy").agg(F.collect_list(F.struct(
                (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop")).alias("stop"))).alias("spans")))
