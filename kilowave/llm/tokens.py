"""Token ids of documents in compressed binary files that give quick access to single documents.

Documents are encoded with a public tokenizer and written in the order of their ids, one file for each
range of ids.  Every document is a zstandard frame of its own, so one can be read without its
neighbours; as short frames compress badly alone, all frames share a dictionary, trained on the
serialized ids of a sample of documents.

A folder holds ``<hash>.dictionary`` and the files; a file is::

    frames | index: one INDEX entry for each document | FOOTER: index place, documents, width, dictionary hash

The table that ``write`` returns lists the files that count: a repeated task leaves a file of its own,
which nothing refers to.

Results for odd input: a NULL or empty text holds the end id only; repeated rows are documents each;
documents with a NULL id come first; an empty table gives no files and no rows.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowave import workspace
from kilowave.llm import tables

INDEX = np.dtype([("has_id", "u1"), ("doc_id", "<i8"), ("place", "<u8"), ("size", "<u8"), ("n_ids", "<u8")])
FOOTER = np.dtype([("index", "<u8"), ("n_docs", "<u8"), ("width", "<u8"), ("dictionary", "S64")])

#: Characters of text that one file holds, about.
FILE_CHARS = 64_000_000
#: The dictionary is trained on about this many documents, none longer than this many characters.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 20_000, 65_536
#: Pieces of text whose ids a worker remembers.
KNOWN_PIECES = 1_000_000

#: A space and Latin letters that no letter or apostrophe follows: byte-level tokenizers never join such a
#: piece with what lies around it, so it has the same ids everywhere.
PIECE = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ÿ]+)(?![\w'])")


class Encoder(dict):
    """Serialized ids of texts.  As a mapping it holds the ids of pieces met before and computes others."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        told = json.loads(definition)
        first = told.get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.in_pieces = (first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
                          and not told.get("normalizer") and not any(" " in t["content"] for t in told.get("added_tokens", [])))

    def __missing__(self, piece: str) -> bytes:
        word = piece[1:]
        if self.in_pieces and piece[0] == " " and word.isascii() and word.isalpha():
            ids = [t.id for t in self.model.tokenize("Ġ" + word)]  # how byte-level models spell a space
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = self[piece] = self.packed(ids)
        return found

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def serialized(self, text: str) -> bytes:
        if not self.in_pieces:
            return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > KNOWN_PIECES:
            self.clear()
        return b"".join([self[piece] for piece in PIECE.split(text) if piece])


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer in a worker, kept from task to task."""
    return Encoder(definition)


def trained_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for texts like the samples; too few samples serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def opened(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder)


def write(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write ``doc_id, text`` as token files; returns ``file, n_docs, n_ids, first_id, start``, one row for each file.

    ``start`` counts the ids of all files before.  ``folder`` must be new and shared by all executors.
    """
    spark = docs.sparkSession
    folder = folder or workspace.new_dir(spark, "tokens")
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_docs, chars = rows.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()

    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n_docs // SAMPLE_DOCS))) == 0
    sample = rows.where(drawn & F.length("text").between(1, SAMPLE_CHARS)).limit(2 * SAMPLE_DOCS).select("text").collect()
    dictionary = trained_dictionary([encoder(definition.value).serialized(r["text"]) for r in sample])
    mark = sha256(dictionary).hexdigest()
    fs, root = opened(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/{mark}.dictionary") as out:
        out.write(dictionary)

    def to_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        end = encode.packed([end_id])
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
        fs, root = opened(folder)
        out, name, entries, place = None, f"{uuid.uuid4().hex}.tokens", [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                out = out or fs.open_output_stream(f"{root}/{name}")
                ids, doc_id = encode.serialized(text.as_py()) + end, doc_id.as_py()
                frame = compress(ids)
                out.write(frame)
                entries.append((doc_id is not None, doc_id or 0, place, len(frame), len(ids) // len(end)))
                place += len(frame)
        if out:
            index = np.array(entries, INDEX)
            out.write(index.tobytes())
            out.write(np.array([(place, len(index), len(end), mark.encode())], FOOTER).tobytes())
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "n_docs": len(index), "n_ids": int(index["n_ids"].sum()),
                                               "first_id": entries[0][1] if entries[0][0] else None}])

    files = max(1, -(-(chars or 0) // FILE_CHARS))
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    written = tables.store(ordered.mapInArrow(to_file, "file string, n_docs long, n_ids long, first_id long"), "token-files")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return written.select(F.concat(F.lit(f"{folder}/"), "file").alias("file"), "n_docs", "n_ids", "first_id",
                          F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


class TokenFile:
    """Reads documents of one file: the index once, then any frame by its place."""

    def __init__(self, file: str):
        folder, _, name = file.rpartition("/")
        fs, root = opened(folder)
        self.source = fs.open_input_file(f"{root}/{name}")
        footer = np.frombuffer(self.source.read_at(FOOTER.itemsize, self.source.size() - FOOTER.itemsize), FOOTER)[0]
        self.index = np.frombuffer(self.source.read_at(int(footer["n_docs"]) * INDEX.itemsize, int(footer["index"])), INDEX)
        self.width = f"<u{footer['width']}"
        mark = footer["dictionary"].decode()
        with fs.open_input_stream(f"{root}/{mark}.dictionary") as stored:
            dictionary = stored.read()
        if sha256(dictionary).hexdigest() != mark:
            raise ValueError(f"{file}: its dictionary has changed")
        self.decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).decompress

    def ids(self, n: int) -> np.ndarray:
        """The ids of the ``n``-th document of the file."""
        entry = self.index[n]
        return np.frombuffer(self.decompress(self.source.read_at(int(entry["size"]), int(entry["place"]))), self.width)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every document of that id; only their frames are read."""
        return [self.ids(n) for n in np.flatnonzero((self.index["doc_id"] == doc_id) & (self.index["has_id"] == 1))]


def read(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files that ``write`` returned.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the ids of all documents before.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(row["file"])
                starts = row["start"] + np.cumsum(tokens.index["n_ids"]) - tokens.index["n_ids"]
                for at in range(0, len(starts), 500):
                    part = tokens.index[at : at + 500]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(part["doc_id"], pa.int64(), mask=part["has_id"] == 0), pa.array(starts[at : at + 500].astype("i8")),
                        pa.array([tokens.ids(at + n).astype("<u4").tobytes() for n in range(len(part))], pa.binary())], ["doc_id", "start", "ids"])

    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(documents, "doc_id long, start long, ids binary")


def token_checksums(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files written for ``documents``.

    ``tokenizer_file`` defaults to the 50,257-token byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    import os

    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = read(write(tables.read(spark, tables_dir, "documents"), tokenizer_file, end_id))
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
