"""Encoding whole texts with a SentencePiece model, and decoding them again.

No piece of the model holds a white-space marker behind another character, so
no merge reaches across the start of a marked word.  A text therefore splits
into marked words that are segmented on their own.  Each task keeps a table of
the distinct words of a block, segments each once, and joins the ids back by
position.  All but that table is made for small parts of the block at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: The white-space marker; the model writes a space as this character.
MARKER = "▁"
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
#: Characters of the texts that share one table of distinct words.
BLOCK_CHARS = 4 << 20
#: Characters of the texts that are split into words, and get their ids, at once; a longer text is a part of its own.
PART_CHARS = 1 << 18
#: Distinct words that the model segments at once.
WORDS_AT_ONCE = 1 << 14


def default_model() -> str:
    """The 32k SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_model(path: str):
    """Read a model and check that its pieces cannot cross the start of a marked word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    crossing = [p for p in map(model.id_to_piece, range(model.get_piece_size())) if MARKER in p.lstrip(MARKER)]
    if crossing:
        raise ValueError(f"pieces cross white-space markers, such as {crossing[0]!r}")
    return model


def _blocks(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    size, block = 0, []
    for text in texts:
        if block and size + len(text) > chars:
            yield block
            size, block = 0, []
        block.append(text)
        size += len(text)
    if block:
        yield block


def _split(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The marked words of all texts, and the offsets at which each text's words begin."""
    words = [_MARKED_WORD.findall(" " + text) if text else [] for text in texts]
    return pa.array(chain.from_iterable(words), pa.string()).dictionary_encode(), np.cumsum([0] + [len(found) for found in words])


def _segment(model, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each marked word, and all their ids."""
    lone, lengths, table = [model.piece_to_id(MARKER)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for start in range(0, len(words), WORDS_AT_ONCE):
        some = words.slice(start, WORDS_AT_ONCE).to_pylist()
        # The model puts a marker before what it encodes, so the word goes in without its first.
        ids = model.encode([word[1:] for word in some], num_threads=1)
        ids = [found if len(word) > 1 else lone for word, found in zip(some, ids)]
        lengths.append(np.array([len(found) for found in ids], np.int64))
        table.append(np.fromiter(chain.from_iterable(ids), np.int32))
    return np.concatenate(lengths), np.concatenate(table)


def encode_texts(model, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one small part of the texts after the other: all ids, and the offsets at which each text's ids begin."""
    for block in _blocks(texts, BLOCK_CHARS):
        parts = [_split(part) for part in _blocks(block, PART_CHARS)]
        words = pa.chunked_array([found for found, _ in parts]).unify_dictionaries()
        length, table = _segment(model, words.chunk(0).dictionary)
        first = np.cumsum(length) - length
        for part, (_, bounds) in zip(words.chunks, parts):
            position = part.indices.to_numpy()
            end = np.concatenate([[0], np.cumsum(length[position])]).astype(np.int64)
            place = np.repeat(first[position] - end[:-1], length[position]) + np.arange(end[-1])
            yield table[place], end[bounds]


def encode_documents(docs: DataFrame, text: str = "text", model: str | None = None, decode: bool = False) -> DataFrame:
    """Add ``tokens`` (array of ids) and, if asked for, ``decoded`` (their text again).

    The ids equal those of the SentencePiece library for the whole text, without
    begin or end ids.  NULL and empty texts have no ids and decode to an empty
    text.  Existing columns named ``tokens`` or ``decoded`` are replaced.

    ``model`` is a path on the driver (default: :func:`default_model`); Spark
    sends the file, whose size does not depend on the data, to every executor.
    """
    path = model or default_model()
    load_model(path)
    docs.sparkSession.sparkContext.addFile(path)
    name, added = os.path.basename(path), ["tokens"] + ["decoded"] * decode
    kept = docs.drop(*added)
    place = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(SparkFiles.get(name))
        for batch in batches:
            start = 0
            for ids, offsets in encode_texts(pieces, (text.as_py() or "" for text in batch.column(place))):
                columns = [column.slice(start, len(offsets) - 1) for column in batch.columns]
                start += len(offsets) - 1
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
                if decode:
                    bounds = offsets.tolist()
                    columns.append(pa.array([pieces.decode(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    types = {"tokens": ArrayType(IntegerType()), "decoded": StringType()}
    return kept.mapInArrow(encode, StructType(kept.schema.fields + [StructField(c, types[c]) for c in added]))


def token_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """Token count and fingerprints of the ids and of the decoded text, per document."""
    coded = encode_documents(docs.select(doc_id, text), text, model, decode=True)
    return coded.select(
        doc_id,
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
