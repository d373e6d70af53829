"""Finding every window of fixed length that a corpus holds more than once.

Comparing all windows would shuffle the corpus many times over, so windows are
grouped first. Each window is stood for by the least hash of the half-windows in
it, its anchor: equal windows have equal anchors. Neighbouring windows share their
anchor, and such a stretch with all its text is one context. So

1. equal contexts are found by one count over (anchor, context hash), which settles
   the inside of long copies;
2. only where an anchor stands in different contexts, one copy of each goes on
   to an exact comparison of the windows in it, anchor by anchor;
3. an anchor with very many contexts (a passage that a large part of the corpus quotes)
   is lengthened first. Each window reaches beyond it by half the remaining units or more on
   one side, so a context falls into at most two, each with a longer anchor; these go through
   the same steps, until every group is small. An anchor as long as a window has one context.

Text units (bytes or words) are compared by 64-bit hashes in steps 1 and 3.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.batches import (BASE_INVERSE, byte_values, mix, power_table, prefix_hashes, raw_bytes, releasing, slices,
                                  span_hashes, stored)

#: Contexts compared in one group; an anchor with more is lengthened.
GROUPED_CONTEXTS = 500
GROUP_BYTES = 2_000_000

#: Cuts texts into units, bytes (uint8) or hashes of words (uint64): all units of a slice of
#: texts in a row, and each text's first unit.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Finds repeated windows exactly. Takes the contexts of whole anchor groups: their groups (ascending),
#: units, and first documents; gives a mask over the windows of each.
Resolver = Callable[[list[int], list[np.ndarray], list[int]], list[np.ndarray]]

OCCURRENCES = "row_key long, doc long, low int, high int, anchor long, context long"
RESOLVED = "context long, runs array<struct<first:int,last:int>>"
CONTEXTS = "anchor long, context long, first_doc long, large boolean, units binary"


def hashes(units: np.ndarray) -> np.ndarray:
    """64-bit values of units."""
    return byte_values()[units] if units.dtype == np.uint8 else units


def hashes_of_length(prefix: np.ndarray, length: int) -> np.ndarray:
    """Hash of every span of ``length`` units."""
    n = len(prefix) - length
    return mix((prefix[length:] - prefix[:n]) * power_table(len(prefix), BASE_INVERSE)[:n])


def window_runs(units: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of window starts with one anchor: text number, lowest and highest
    start (in the text), anchor and hash of all units the stretch's windows cover."""
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    half = window // 2
    if len(units) < window:
        return none
    prefix = prefix_hashes(hashes(units))
    halves = least = hashes_of_length(prefix, half)
    width, reach = 1, window - half + 1  # half-windows in a window
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    new = np.ones(len(least), bool)
    # The leftmost least half-window is another one once the window has passed it.
    new[1:] = (least[1:] != least[:-1]) | (halves[:len(least) - 1] == least[:-1])
    begins = first[:-1]
    new[begins[begins < len(least)]] = True
    low = np.flatnonzero(new)
    text = np.searchsorted(first, low, "right") - 1
    high = np.minimum(np.append(low[1:], len(least)) - 1, first[text + 1] - window)
    keep = high >= low
    low, high, text = low[keep], high[keep], text[keep]
    return text, low - first[text], high - first[text], least[low], span_hashes(prefix, low, high + window)


def occurrences(docs: DataFrame, units: Units, window: int) -> DataFrame:
    """All contexts of all documents (``row_key``, ``doc``, ``text``)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield occurrence_rows(part, *window_runs(*units(*raw_bytes(part.column("text"))), window))

    return docs.select("row_key", "doc", "text").mapInArrow(releasing(find), OCCURRENCES)


def occurrence_rows(part: pa.RecordBatch, text: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray,
                    context: np.ndarray) -> pa.RecordBatch:
    """The stretches found in the texts of ``part`` as rows."""
    take = pa.array(text)
    return pa.RecordBatch.from_arrays(
        [part.column("row_key").take(take), part.column("doc").take(take), pa.array(low.astype(np.int32)),
         pa.array(high.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64))],
        names=["row_key", "doc", "low", "high", "anchor", "context"])


def longer_anchors(units: np.ndarray, first: np.ndarray, anchors: np.ndarray, length: int,
                   window: int) -> tuple[np.ndarray, ...]:
    """The windows of each context, dealt to two longer anchors, in the form of ``window_runs``:
    those that start far enough before the anchor of ``length`` units, and the others, which end
    far enough behind it."""
    more = (window - length + 1) // 2
    prefix = prefix_hashes(hashes(units))
    row = np.repeat(np.arange(len(anchors)), np.diff(first))
    same = np.flatnonzero(hashes_of_length(prefix, length) == anchors[row[:len(units) - length + 1]])
    at = same[np.unique(row[same], return_index=True)[1]]  # an anchor's first place is the one all windows hold
    last = first[1:] - window
    text = np.tile(np.arange(len(anchors)), 2)
    low = np.concatenate([first[:-1], np.maximum(first[:-1], at - more + 1)])
    high = np.concatenate([np.minimum(last, at - more), last])
    begin = np.concatenate([at - more, at])
    keep = high >= low
    text, low, high, begin = text[keep], low[keep], high[keep], begin[keep]
    return (text, low - first[text], high - first[text], hashes_of_length(prefix, length + more)[begin],
            span_hashes(prefix, low, high + window))


def finer_occurrences(contexts: DataFrame, units: Units, length: int, window: int) -> DataFrame:
    """The contexts (``row_key``, ``doc``, ``text``, ``anchor``) as texts that hold contexts of longer anchors."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            anchors = part.column("anchor").to_numpy().view(np.uint64)
            yield occurrence_rows(part, *longer_anchors(*units(*raw_bytes(part.column("text"))), anchors, length, window))

    return contexts.mapInArrow(releasing(find), OCCURRENCES)


def with_units(docs: DataFrame, wanted: DataFrame, units: Units, window: int) -> DataFrame:
    """The ``wanted`` contexts with their units, cut from the texts that hold them."""
    names = ["anchor", "context", "first_doc", "large"]
    places = wanted.groupBy("row_key").agg(F.collect_list(F.struct(*names, "low", "high")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            all_units, first = units(*raw_bytes(part.column("text")))
            lists = part.column("places")
            flat = lists.flatten()
            row = np.repeat(first[:-1], lists.value_lengths().to_numpy())
            low, high = (flat.field(i).to_numpy() for i in (4, 5))
            cuts = [all_units[a:b].tobytes() for a, b in zip(row + low, row + high + window, strict=True)]
            yield pa.RecordBatch.from_arrays([*(flat.field(i) for i in range(4)), pa.array(cuts, pa.binary())],
                                             names=[*names, "units"])

    return docs.select("row_key", "text").join(places, "row_key").select("text", "places").mapInArrow(releasing(cut), CONTEXTS)


def resolve_groups(contexts: DataFrame, resolver: Resolver, kind: type) -> DataFrame:
    """The repeated windows of each context, found among all contexts of its anchor."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # ends with the group that may go on
        for batch in slices(batches, "units", GROUP_BYTES):
            anchors = batch.column("anchor").to_numpy()
            last = int(np.argmax(anchors == anchors[-1]))  # where the batch's last group starts
            if last:
                yield from resolve([*held, batch.slice(0, last)])
                held = [batch.slice(last)]
            elif held and held[-1].column("anchor")[0].as_py() != anchors[0]:
                yield from resolve(held)
                held = [batch]
            else:
                held.append(batch)
        yield from resolve(held)

    def resolve(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        table = pa.Table.from_batches(held)
        units = [np.frombuffer(u.as_buffer(), kind) for u in table["units"]]
        masks = resolver(table["anchor"].to_pylist(), units, table["first_doc"].to_pylist())
        rows = [{"context": c, "runs": [{"first": int(f), "last": int(e) - 1} for f, e in mask_runs(m)]}
                for c, m in zip(table["context"].to_pylist(), masks, strict=True) if m.any()]
        runs = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("context", pa.int64()), ("runs", runs)]))

    # Work per byte is high, so partitions are not merged by their size.
    partitions = int(contexts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (contexts.select("anchor", "context", "first_doc", "units").repartition(partitions, "anchor")
            .sortWithinPartitions("anchor", "first_doc").mapInArrow(releasing(groups), RESOLVED))


def mask_runs(mask: np.ndarray) -> np.ndarray:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2)


def repeated_runs(docs: DataFrame, found: DataFrame, units: Units, kind: type, window: int, length: int,
                  resolver: Resolver, earlier: bool) -> DataFrame:
    """``row_key`` and the ``runs`` of starts of repeated windows (``first`` to ``last``) for each text
    with any. ``found`` holds the contexts of the texts by anchors of ``length`` units."""
    contexts = found.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc").alias("first_doc"),
        F.min(F.struct("doc", "row_key", "low", "high")).alias("at"))
    contexts = stored(contexts.join(
        contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchor", "left")
        .where("n > 1 OR copies > 1"), "contexts")
    compared = stored(with_units(docs, contexts.where("n > 1").select(
        "anchor", "context", "first_doc", (F.col("n") > GROUPED_CONTEXTS).alias("large"), "at.row_key", "at.low", "at.high"),
        units, window), "compared")
    runs = resolve_groups(compared.where("NOT large"), resolver, kind)
    # Equal contexts have equal anchors, so the context alone names a row.
    large = compared.where("large").select(F.col("context").alias("row_key"), F.col("first_doc").alias("doc"),
                                           F.col("units").alias("text"), "anchor")
    if not large.isEmpty():
        as_units = lambda data, offsets: (data.view(kind), offsets // np.dtype(kind).itemsize)
        finer = stored(finer_occurrences(large, as_units, length, window), "occurrences")
        runs = runs.unionByName(
            repeated_runs(large, finer, as_units, kind, window, length + (window - length + 1) // 2, resolver, earlier)
            .withColumnRenamed("row_key", "context"))
    verdicts = contexts.select("anchor", "context", "copies", "first_doc").join(runs, "context", "left")
    # Read from files, the verdicts let Spark split the join below where one context has very many places.
    verdicts = stored(verdicts.where("copies > 1 OR runs IS NOT NULL"), "verdicts")
    whole = F.col("first_doc") < F.col("doc") if earlier else F.col("copies") > 1
    run = lambda first, last: F.struct((F.col("low") + first).alias("first"), (F.col("low") + last).alias("last"))
    runs = F.when(whole, F.array(run(F.lit(0), F.col("high") - F.col("low")))).otherwise(
        F.transform("runs", lambda r: run(r["first"], r["last"])))
    return (found.join(verdicts, ["anchor", "context"])
            .select("row_key", runs.alias("runs")).where("runs IS NOT NULL")
            .groupBy("row_key").agg(F.flatten(F.collect_list("runs")).alias("runs")))


def repeated_spans(docs: DataFrame, units: Units, kind: type, window: int, resolver: Resolver,
                   earlier: bool) -> DataFrame:
    """``row_key`` and the ``spans`` of units that repeated windows cover, for each text with any.

    ``docs`` has ``row_key``, ``doc`` (its place in the order of documents) and ``text``. A
    window counts as repeated if it also starts in an earlier document (``earlier``) or
    anywhere else. Spans may overlap."""
    found = stored(occurrences(docs, units, window), "occurrences")
    runs = repeated_runs(docs, found, units, kind, window, window // 2, resolver, earlier)
    return runs.select("row_key", F.transform("runs", lambda r: F.struct(
        r["first"].alias("start"), (r["last"] + window).alias("end"))).alias("spans"))


def covered(spans: pa.Scalar, n: int) -> np.ndarray:
    """Which of ``n`` units lie in one of the spans; null: none."""
    steps = np.zeros(n + 1, np.int64)
    if spans.is_valid:
        np.add.at(steps, spans.values.field(0).to_numpy(), 1)
        np.add.at(steps, spans.values.field(1).to_numpy(), -1)
    return np.cumsum(steps[:-1]) > 0
