"""Remove passages that occur again anywhere else, found by sorting texts column by column.

Two equal passages of the wanted length hold the same rarest-looking short
string, their anchor, at the same place.  So the places around equal anchors
are lined up, and only they need comparing.  Their suffix order is built from
right to left: every round inserts one symbol of each text in front, reads the
new order off the old one (the symbols in suffix order are the column's
Burrows-Wheeler transform) and updates the common prefixes of neighbours.  A
passage is repeated when its prefix shared with a neighbour is long enough.

Everything between the rounds' arrays lies in files: texts are stored once,
bucketed by their fingerprint, and anchors, lined-up places and spans pass from
step to step through shuffles or stored tables that are read in sequence.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.shingles import mix, text_blocks
from gridpulse.session import new_work_dir
from gridpulse.sources.store import remove_own_folder

#: Bytes of an anchor, a power of two.
ANCHOR_BYTES = 32
#: Places with one anchor that are sorted together; more are sorted in tiles whose rests are compared afterwards.
TILE_ROWS = 8192
#: Places of many anchors that are sorted at a time.
ROWS_AT_ONCE = 8192

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15
_LOW, _HIGH = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all passages of ``length`` bytes: text, first and last passage start, place and hash.

    A passage's anchor is its leftmost string of ``ANCHOR_BYTES`` with the
    smallest hash, so neighbouring passages mostly share one.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0] + [len(t) for t in texts])
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    hashes, size = _CODES[data], 1
    while size < ANCHOR_BYTES:
        hashes = hashes[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes = mix(hashes)
    # The smallest of a run of windows, by doubling; the place in the low half breaks ties to the left.
    least, span, window = (hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64), 1, length - ANCHOR_BYTES + 1
    while 2 * span <= window:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < window:
        least = np.minimum(least[: len(least) - window + span], least[window - span :])
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + length <= bounds[text + 1])
    place, text = (least[inside] & _LOW).astype(np.int64), text[inside]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])])) if len(inside) else inside
    last = np.append(new[1:], len(inside)) - 1 if len(inside) else inside
    text, start = text[new], bounds[text[new]]
    return text, inside[new] - start, inside[last] - start, place[new] - start, hashes[place[new]]


def _lowest_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of ``values[first..last]`` for each pair, by tables of runs that double."""
    size = last - first + 1
    out, table, span = values[last].copy(), values, 1
    while True:
        use = np.flatnonzero((size >= span) & (size < 2 * span))
        out[use] = np.minimum(table[first[use]], table[last[use] - span + 1])
        if not (size >= 2 * span).any():
            return out
        table, span = np.minimum(table[:-span], table[span:]), 2 * span


def repeated_starts(symbols: np.ndarray, group: np.ndarray, length: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the first ``columns`` columns start ``length`` symbols that another row of the group has there.

    ``symbols`` has one lined-up text per row, 0 where there is none; rows of a
    group are adjacent.  The second result marks one row for each different
    ``length`` symbols of a column.
    """
    rows, width = symbols.shape
    found, heads = np.zeros((rows, columns), bool), np.zeros((rows, columns), bool)
    order, common = np.arange(rows), np.zeros(rows, np.int32)
    block = group.astype(np.int64) << 9
    by_column = np.ascontiguousarray(symbols.T)
    for column in range(width - 1, -1, -1):
        # The symbols to insert, in the order of the suffixes behind them.
        transform = by_column[column][order]
        moved = np.argsort(block + transform, kind="stable")
        sorted_symbols = transform[moved]
        same = (sorted_symbols[1:] == sorted_symbols[:-1]) & (sorted_symbols[1:] > 0) & (group[1:] == group[:-1])
        at = np.flatnonzero(same) + 1
        new = np.zeros(rows, np.int32)
        if len(at):
            new[at] = 1 + _lowest_between(common, moved[at - 1] + 1, moved[at])
        order, common = order[moved], new
        if column < columns:
            longest = np.maximum(common, np.append(common[1:], 0))
            found[order[longest >= length], column] = True
            heads[order[common < length], column] = True
    return found, heads


def _line_up(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The passages around each anchor as rows of symbols whose anchors share a column, and each row's first column."""
    passage = table.column("passage").combine_chunks()
    offsets = np.frombuffer(passage.buffers()[1], np.int64)[passage.offset : passage.offset + len(passage) + 1]
    data = np.frombuffer(passage.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    sizes, columns = np.diff(offsets), length - ANCHOR_BYTES + 1
    first = columns - 1 - table.column("before").to_numpy()
    symbols = np.zeros((len(sizes), columns - 1 + length), np.uint16)
    # Each byte goes to its row, shifted so that the anchors share a column.
    shift = np.arange(len(sizes)) * symbols.shape[1] + first - (offsets[:-1] - offsets[0])
    symbols.reshape(-1)[np.arange(len(data)) + np.repeat(shift, sizes)] = data.astype(np.uint16) + 1
    return symbols, first, columns


def _compare(table: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated spans of the places in ``table``, and each different passage of tiles that other tiles may repeat."""
    symbols, first, columns = _line_up(table, length)
    key = np.stack([table.column("anchor").to_numpy(), table.column("tile").to_numpy()])
    group = np.cumsum(np.concatenate([[0], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
    found, heads = repeated_starts(symbols, group, length, columns)
    start = table.column("start").to_numpy()
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    spans = (row, start[row] + low - first[row], start[row] + high - 1 - first[row] + length)
    passages = table.column("passage")
    rest_row, rest_start, rest = [], [], []
    for r in np.flatnonzero(table.column("tiles").to_numpy() > 1):
        text = passages[r].as_py()
        for at in range(len(text) - length + 1):
            if heads[r, first[r] + at]:
                rest_row.append(r)
                rest_start.append(start[r] + at)
                rest.append(hashlib.blake2b(text[at : at + length], digest_size=16).digest())
    rows = np.concatenate([spans[0], np.array(rest_row, np.int64)])
    begin = np.concatenate([spans[1], np.array(rest_start, np.int64)])
    end = np.concatenate([spans[2], np.array(rest_start, np.int64) + length])
    texts = table.column("text_key").combine_chunks().take(pa.array(rows))
    return pa.record_batch(
        [texts.cast(pa.binary()), pa.array(begin), pa.array(end), pa.array([None] * len(spans[0]) + rest, pa.binary())],
        ["text_key", "begin", "end", "rest"],
    )


def repeated_passages(documents: DataFrame, length: int = 200, doc_id: str = "doc_id") -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes found at another place too.

    Texts count as UTF-8 bytes, and passages never cross documents.  All
    strings are judged on the input, the same document included.  Returns one
    row per row of ``documents``: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` of what stays, and ``spans``
    (begin and end of the runs).  NULL and empty texts have nothing to remove;
    texts shorter than ``length`` stay whole; repeated rows repeat each other.
    """
    spark = documents.sparkSession
    work, table = new_work_dir(spark, "passages"), f"gridpulse_texts_{uuid.uuid4().hex}"
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.col(doc_id).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = rows.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    # Both later joins need the texts by key, so they are stored that way and never shuffled again.
    distinct.write.bucketBy(buckets, "text_key").option("path", f"{work}/texts").saveAsTable(table)
    texts = spark.table(table)

    def find_anchors(batches):
        for batch in batches:
            for first, block in text_blocks(batch.column("text"), lower=False):
                row, start, stop, place, hashes = anchors(block, length)
                keys = batch.column("text_key").take(pa.array(first + row))
                yield pa.record_batch(
                    [pa.array(hashes.view(np.int64)), keys, *(pa.array(x.astype(np.int32)) for x in (start, stop, place - start))],
                    ["anchor", "text_key", "start", "stop", "before"],
                )

    long_enough = texts.where(F.octet_length("text") >= length).select("text_key", "text")
    long_enough.mapInArrow(find_anchors, "anchor long, text_key binary, start int, stop int, before int").write.parquet(f"{work}/anchors")
    found = spark.read.parquet(f"{work}/anchors")
    counted = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    # Stored, because Spark can split a very common anchor in the join below only if both sides are shuffled for it.
    counted.select("anchor", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("tiles")).write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")
    place = F.struct("anchor", "tiles", "start", "stop", "before")
    # A text's list is bounded by its own length.
    wanted = found.join(shared, "anchor").groupBy("text_key").agg(F.collect_list(place).alias("places"))
    cut = texts.join(wanted, "text_key").select("text_key", F.encode("text", "utf-8").alias("bytes"), F.explode("places").alias("p"))
    lined_up = cut.select(
        "text_key",
        "p.anchor",
        F.pmod(F.xxhash64("text_key", "p.start"), F.col("p.tiles")).cast("int").alias("tile"),
        "p.tiles",
        F.col("p.start").cast("long").alias("start"),
        F.col("p.before").cast("long").alias("before"),
        F.substring("bytes", F.col("p.start") + 1, F.col("p.stop") - F.col("p.start") + length).alias("passage"),
    )

    def compare(batches):
        schema = pa.schema([("text_key", pa.large_binary()), ("passage", pa.large_binary())])
        held = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            for name in schema.names:
                part = part.set_column(part.schema.get_field_index(name), name, part.column(name).cast(pa.large_binary()))
            held = part if held is None else pa.concat_tables([held, part])
            if len(held) < ROWS_AT_ONCE:
                continue
            # The last group may go on in the next batch; a group has a bounded number of rows.
            anchor, tile = held.column("anchor").to_numpy(), held.column("tile").to_numpy()
            whole = np.flatnonzero((anchor != anchor[-1]) | (tile != tile[-1]))
            if len(whole):
                yield _compare(held.slice(0, whole[-1] + 1), length)
                held = held.slice(whole[-1] + 1)
        if held is not None and len(held):
            yield _compare(held, length)

    # Equal anchors of one tile arrive one after another.
    sorted_places = lined_up.repartition("anchor", "tile").sortWithinPartitions("anchor", "tile")
    sorted_places.mapInArrow(compare, "text_key binary, begin long, end long, rest binary").write.parquet(f"{work}/spans")
    spans = spark.read.parquet(f"{work}/spans")
    rest = spans.where("rest is not null")
    again = rest.groupBy("rest").agg(F.count("*").alias("n")).where("n > 1").select("rest")
    spans = spans.where("rest is null").unionByName(rest.join(again, "rest", "left_semi").select(spans.columns))
    lists = spans.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    def remove(batches):
        for batch in batches:
            out = []
            for value, copies, found in zip(*(batch.column(c).to_pylist() for c in ("text", "copies", "spans"))):
                data, merged = value.encode(), []
                if copies > 1 and len(data) >= length:
                    found = [{"begin": 0, "end": len(data)}]
                for span in found or ():
                    if merged and span["begin"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["end"])
                    else:
                        merged.append([span["begin"], span["end"]])
                kept, at = hashlib.sha256(), 0
                for begin, end in [*merged, [len(data), len(data)]]:
                    kept.update(data[at:begin])
                    at = end
                out.append((len(data), sum(e - b for b, e in merged), len(merged), kept.hexdigest(), merged))
            columns = list(zip(*out)) if out else [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
            yield pa.record_batch(
                [batch.column("text_key"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    digests = texts.join(lists, "text_key", "left").mapInArrow(
        remove, "text_key binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>"
    )
    result = rows.select("id", "text_key").join(digests, "text_key").drop("text_key").withColumnRenamed("id", doc_id).checkpoint()
    spark.sql(f"DROP TABLE {table}")
    remove_own_folder(spark, work)
    return result
