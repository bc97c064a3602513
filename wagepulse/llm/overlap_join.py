"""Join of documents whose sets of word runs overlap enough: a blocked product of the document-by-run matrix.

The matrix has a row per distinct set and a column per word run. Two sets that
overlap by ``percent`` of their union share some of their rarest runs, so only a
size-derived beginning of each row, rarest runs first, is dealt out by column.
Short columns add up how often two rows meet; pairs that meet less often than
their sizes ask for are discarded. Rows of long columns are dealt out once more,
by two neighbouring runs, which only texts with much in common share. A column
that is still long is multiplied with its central row only, and what stays open
in it is settled by the runs in which its rows differ from that one. Whole
products are taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.llm.components import components
from wagepulse.llm.near_copies import sharing_changes, word_sets
from wagepulse.llm.staged import discard, staged
from wagepulse.llm.words import blocks, mix64, utf8

COUNTER_BITS = 18
BLOCK_RUNS = 1 << 20
MEETINGS = 4  # columns that a similar pair shares at least, unless its sets are smaller
IDS_SENT = 1 << 20  # IDs that are sent to all tasks; with more, both sides are dealt out
SHORT = 64  # rows of a column whose pairs are counted one by one
_OTHER = np.uint64(0x9E3779B97F4A7C15)


def _counter(runs: np.ndarray) -> np.ndarray:
    """The counter that a run shares with others of equal leading bits."""
    return (runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _digests(sets: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Two numbers that tell whole sets apart."""
    return {
        "one": np.array([int(mix64(s).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).view(np.int64),
        "two": np.array([int(mix64(s ^ _OTHER).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).view(np.int64),
    }


def _measure(run: int):
    """Size and digests of every set; each task adds one row with its count of runs."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in blocks(batches):
            sets = word_sets(*utf8(batch.column("text")), run)
            counts += np.bincount(_counter(np.concatenate(sets)), minlength=1 << COUNTER_BITS)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            none = pa.nulls(len(sets), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "size": sizes} | _digests(sets) | {"counts": none})
        missing = {name: pa.nulls(1, pa.int64()) for name in ("doc_id", "size", "one", "two")}
        yield pa.RecordBatch.from_pydict(missing | {"counts": pa.array([counts], pa.list_(pa.int64()))})

    return measure


def _rare_first(run: int, counts: np.ndarray, percent: int | None = None):
    """Every set's runs, the rarest first; with ``percent``, only those of which a similar set shares ``MEETINGS``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = word_sets(*utf8(batch.column("text")), run)
            digests = _digests(sets)
            for at, s in enumerate(sets):
                needed = len(s) if percent is None else len(s) - (len(s) * percent + 99) // 100 + MEETINGS
                sets[at] = s[np.argsort(counts[_counter(s)], kind="stable")][:needed]
            offsets = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
            runs = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_pydict(digests | {"runs": runs})

    return read


def _multiply(percent: int):
    """Products of a block's rows with their central rows, without those too small for the sizes."""

    def product(rows: pa.Table, centres: pa.Table) -> pa.Table:
        none = np.zeros(0, dtype=np.int64)
        if not len(rows):
            return pa.table({"a": none, "b": none})
        # Entries of the central rows as (run, centre) numbers, in order.
        names, number = np.unique(centres["centre"].to_numpy(), return_inverse=True)
        lengths = centres["runs"].combine_chunks().value_lengths().to_numpy()
        values = centres["runs"].combine_chunks().flatten().to_numpy()
        columns, column = np.unique(values, return_inverse=True)
        entries = np.unique(column * len(names) + np.repeat(number, lengths))
        size = np.zeros(len(names), dtype=np.int64)
        size[number] = lengths

        sizes = rows["runs"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        values = rows["runs"].combine_chunks().flatten().to_numpy()
        centre = np.searchsorted(names, rows["centre"].to_numpy())
        row = np.repeat(np.arange(len(rows)), sizes)
        column = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
        entry = column * len(names) + centre[row]
        place = np.minimum(np.searchsorted(entries, entry), len(entries) - 1)
        shared = (columns[column] == values) & (entries[place] == entry)
        overlap = np.bincount(row[shared], minlength=len(rows))
        close = overlap * 100 >= (sizes + size[centre] - overlap) * percent
        return pa.table({"a": names[centre[close]], "b": rows["node"].to_numpy()[close]})

    return product


def overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``centre``, ``node`` whose sets overlap enough, as ``a``, ``b``; ``sets`` has ``node``, ``size`` and ``runs``.

    Rows of one centre go to one block, or to several if they are too many for it.
    """
    pairs = staged(pairs.distinct().join(sets.select("node", "size"), "node"), "pairs")
    total = pairs.agg(F.sum("size")).first()[0] or 0
    n_blocks = total // BLOCK_RUNS + 1
    parts = pairs.groupBy("centre").agg(F.ceil(F.sum("size") / BLOCK_RUNS).alias("parts"))

    def block(part):
        return F.pmod(F.xxhash64("centre", part), F.lit(n_blocks)).alias("block")

    rows = pairs.drop("size").join(parts, "centre").select("centre", "node", block(F.pmod(F.xxhash64("node"), "parts")))
    centres = parts.select("centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).select("centre", block("part"))
    dealt = rows.join(sets.select("node", "runs"), "node").select("centre", "node", "block", "runs")
    central = centres.distinct().join(sets.select(F.col("node").alias("centre"), "runs"), "centre").select("centre", "block", "runs")
    # New names keep the two sides apart, as both read the same tables.
    dealt, central = dealt.toDF(*dealt.columns), central.toDF(*central.columns)
    return dealt.groupBy("block").cogroup(central.groupBy("block")).applyInArrow(_multiply(percent), "a long, b long")


def _only(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of a wide table with one of the ``ids``, whose one column names the key; few IDs go to the rows."""
    return table.join(_sent_if_few(staged(ids.distinct(), "ids")), ids.columns[0], "left_semi")


def _sent_if_few(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= IDS_SENT else ids


def _columns(entries: DataFrame) -> DataFrame:
    """The ``run``, ``node``, ``size`` of columns with several rows, and how many ``rows`` each has."""
    lengths = entries.groupBy("run").agg(F.count("*").alias("rows")).where("rows > 1")
    return staged(entries.join(lengths, "run"), "columns")


def _meeting(columns: DataFrame, percent: int, least: Column) -> DataFrame:
    """Pairs of rows of similar size that meet in ``MEETINGS`` short columns, or in ``least`` if that is fewer."""
    short = columns.where(F.col("rows") <= SHORT)
    a, b = short.alias("a"), short.alias("b")
    smaller, larger = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    similar_size = smaller * 100 >= larger * percent
    together = a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.node") < F.col("b.node")) & similar_size)
    together = together.select(F.col("a.node").alias("centre"), F.col("b.node").alias("node"), larger.alias("larger"))
    counted = together.groupBy("centre", "node", "larger").agg(F.count("*").alias("meetings"))
    return counted.where(F.col("meetings") >= F.least(F.lit(MEETINGS), least)).select("centre", "node")


def _neighbouring_runs(sets: DataFrame, percent: int) -> DataFrame:
    """Each row's beginning again, dealt out by two runs that follow each other in it.

    Runs that only one of two sets has stand between common ones, so twice as
    long a beginning holds ``MEETINGS`` pairs of neighbours that both have.
    """
    n = F.least(F.col("size") - 1, 2 * (F.col("size") - F.ceil(F.col("size") * percent / 100)) + MEETINGS).cast("int")
    pairs = F.zip_with(F.slice("runs", F.lit(1), n), F.slice("runs", F.lit(2), n), lambda one, two: F.xxhash64(one, two))
    return sets.where("size > 1").select(F.explode(pairs).alias("run"), "node", "size")


def _with_central_row(long: DataFrame) -> DataFrame:
    """Add each column's ``centre``: the row that meets the most others in all its columns.

    Of a group of near copies that is one that was changed little, and the same one in most columns.
    """
    company = long.groupBy("node").agg(F.sum("rows").alias("company"))
    central = long.join(company, "node").groupBy("run").agg(F.max_by("node", F.struct("company", "node")).alias("centre"))
    return staged(long.join(central, "run").select("run", "node", "centre"), "long-columns")


def overlap_groups(docs: DataFrame, run: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``run``-word runs overlap by ``percent`` of their union, and group what is linked.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    compared with A-Z as a-z. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (distinct runs) and ``component_id``, the smallest ``doc_id``
    reachable by links. No link is missed, whatever the size of a group.

    A text with fewer words than a run counts as one run. Null texts and texts
    without words are linked with nothing, as are rows without ``doc_id``. Rows
    that share a ``doc_id`` are compared each for itself. An empty table gives
    no rows. ``percent`` must be above 50.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = staged(docs.mapInArrow(_measure(run), "doc_id long, size long, one long, two long, counts array<long>"), "sizes")
    # The counters order runs by how common they are; their number is fixed.
    summed = measured.where("counts is not null").select(F.posexplode("counts").alias("at", "n")).groupBy("at").agg(F.sum("n"))
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for at, n in summed.collect():
        counts[at] = n

    # Equal sets are one row of the matrix.
    found = measured.where("counts is null").drop("counts")
    linkable = found.where("size > 0 and doc_id is not null")
    sets = linkable.groupBy("one", "two").agg(F.min("doc_id").alias("first_doc"), F.first("size").alias("size"))
    sets = staged(sets.withColumn("node", F.monotonically_increasing_id()), "sets")

    known = docs.where("doc_id is not null and text is not null")
    runs = known.mapInArrow(_rare_first(run, counts, percent), "one long, two long, runs array<long>")
    # One digest is enough here: a set of equal digest only adds pairs, and these are multiplied out.
    column = Window.partitionBy("run")
    entries = runs.select("one", F.explode("runs").alias("run"))
    entries = entries.select("run", "one", (F.min("one").over(column) != F.max("one").over(column)).alias("shared"))
    entries = staged(entries.where("shared").select("run", "one").distinct(), "matrix")
    columns = _columns(entries.join(sets.select("one", "node", "size"), "one").select("run", "node", "size"))
    discard(entries)
    pairs = staged(_meeting(columns, percent, F.ceil(F.col("larger") * percent / 100)), "candidates")

    crowded = columns.where(F.col("rows") > SHORT).select("node")
    wanted = pairs.select("node").union(pairs.select("centre")).union(crowded).distinct().join(sets, "node")
    wanted = staged(wanted, "wanted-sets")
    texts = _only(known, wanted.select(F.col("first_doc").alias("doc_id")))
    whole = texts.mapInArrow(_rare_first(run, counts), "one long, two long, runs array<long>")
    whole = staged(whole.join(_sent_if_few(wanted), ["one", "two"]).select("node", "size", "runs"), "runs")

    neighbours = _columns(_neighbouring_runs(_only(whole, crowded), percent).distinct())
    pairs = pairs.union(_meeting(neighbours, percent, F.ceil(F.col("larger") * (2 * percent - 100) / 100) - 1))
    long = _with_central_row(neighbours.where(F.col("rows") > SHORT))
    pairs = pairs.union(long.where("node <> centre").select("centre", "node"))

    roots = components(overlapping(pairs, whole, percent))
    placed = long.join(roots, "node", "left").select("run", "node", "centre", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("run")
    unsettled = placed.join(mixed, "run").select("centre", F.col("node").alias("doc_id"), "root").distinct()
    unsettled = staged(unsettled, "unsettled")
    open_sets = _only(whole, unsettled.select(F.col("doc_id").alias("node")).union(unsettled.select("centre")))
    open_sets = staged(open_sets, "open-sets")
    candidates = sharing_changes(unsettled, open_sets.withColumnRenamed("node", "doc_id"), percent)
    late = staged(overlapping(candidates.toDF("centre", "node"), open_sets, percent), "late-links")
    if not late.isEmpty():
        roots = components(roots.union(late))

    grouped = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component"))
    named = grouped.join(first, "root").select("one", "two", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.join(named, ["one", "two"], "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
