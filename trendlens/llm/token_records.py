"""Token ids in length-delimited binary record files with an offset index.

A record file is a run of records, each
``length (uint64) | masked CRC-32 of the length | payload | masked CRC-32 of the payload``,
all little-endian; the payload is the document's token ids as uint16, or as
uint32 where the vocabulary has more than 65,536 ids. Beside each file
``NAME.rec`` lies ``NAME.idx``, an Arrow file with the id, byte offset, token
count and first token of every record, for reads in any order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlens.llm.tables import BYTE_CHARACTERS, KnownEntries, read_table
from trendlens.session import new_work_dir
from trendlens.sources.staging import stage

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: A file is closed once it holds this much.
FILE_BYTES = 128 << 20
READ_BYTES = 8 << 20
CACHED_WORDS = 500_000
CRC_MASK = 0xA282EAD8

INDEX = pa.schema([("id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("first_token", pa.int64())])
MANIFEST = "part int, seq int, file string, records long, tokens long, width int"
#: How byte-level vocabularies of this kind split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = [chr(c) for c in [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]
#: White space that the vocabulary's split pattern may join across a space.
JOINED_SPACE = [f"{c} " for c in SPACES] + [f" {c}" for c in SPACES if c != " "]
PIECES = re.compile(r"\s+(?!\S)| ?\S+|\s")
#: Characters that only one of the two regular expression libraries takes for white space.
SEPARATORS = ["\x1c", "\x1d", "\x1e", "\x1f"]


class PieceIds:
    """Token ids, as bytes, of text pieces that begin at a word's leading space.

    The split pattern of a byte-level vocabulary never joins such pieces, so a
    text's ids are those of its pieces in a row.
    """

    def __init__(self, tokenizer: Tokenizer, width: int):
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, "I" if width == 4 else "H"
        self.unusual = SEPARATORS + [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.parts = KnownEntries(self.encode_part, CACHED_WORDS)
        self.pieces = KnownEntries(self.encode_piece, CACHED_WORDS)
        #: The same for words whose leading space was cut off.
        self.spaced = KnownEntries(lambda word: self.encode_piece(" " + word), CACHED_WORDS)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def encode_part(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return self.packed([t.id for t in self.model.tokenize(letters)])

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, SPLIT.findall(piece)))

    def encode(self, text: str) -> bytes:
        if any(map(text.__contains__, self.unusual)):
            return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if any(map(text.__contains__, JOINED_SPACE)):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        first, *rest = text.split(" ")
        return (self.pieces[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


_cached: dict[int, PieceIds] = {}


def piece_ids(definition: str, width: int) -> PieceIds:
    """The worker's piece table, kept from task to task."""
    key = hash((definition, width))
    if key not in _cached:
        _cached.clear()
        _cached[key] = PieceIds(Tokenizer.from_str(definition), width)
    return _cached[key]


def _masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + CRC_MASK) & 0xFFFFFFFF


class RecordFile:
    """One record file and its index while they are written."""

    def __init__(self, folder: str, width: int):
        self.store, path = fs.FileSystem.from_uri(folder)
        self.name, self.base, self.width = f"tokens-{uuid.uuid4().hex}", path, width
        self.out = self.store.open_output_stream(f"{path}/{self.name}.rec")
        self.entries: list[tuple] = []
        self.size = self.tokens = 0

    def add(self, doc_id: int | None, payload: bytes) -> None:
        length = struct.pack("<Q", len(payload))
        frame = b"".join((length, struct.pack("<I", _masked(length)), payload, struct.pack("<I", _masked(payload))))
        self.out.write(frame)
        n = len(payload) // self.width
        self.entries.append((doc_id, self.size, n, self.tokens))
        self.size += len(frame)
        self.tokens += n

    def close(self) -> None:
        self.out.close()
        columns = zip(*self.entries, strict=True)
        index = pa.table([pa.array(c, pa.int64()) for c in columns], schema=INDEX)
        with self.store.open_output_stream(f"{self.base}/{self.name}.idx") as out, pa.ipc.new_file(out, INDEX) as writer:
            writer.write_table(index)


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the records in ascending order of ids.

    ``folder`` must be reachable by every executor. Returns the manifest: one
    row for each file in order, with its records, tokens and token width. A
    task that is run again writes new files, and only those of the successful
    attempt are in the manifest. Null ids come first, repeated ids lie side
    by side; a null or empty text is a record of the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    wide = Tokenizer.from_str(definition).get_vocab_size() > 1 << 16
    width = 4 if wide else 2
    end = end_id.to_bytes(width, "little")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, seq, file = piece_ids(definition, width), TaskContext.get().partitionId(), 0, None

        def closed(f: RecordFile) -> pa.RecordBatch:
            f.close()
            row = {"part": part, "seq": seq, "file": f.name, "records": len(f.entries), "tokens": f.tokens, "width": width}
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], names=list(row))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                file = file or RecordFile(folder, width)
                file.add(doc_id.as_py(), pieces.encode(text.as_py() or "") + end)
                if file.size >= FILE_BYTES:
                    yield closed(file)
                    seq, file = seq + 1, None
        if file:
            yield closed(file)

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id", F.length("text"))
        .sortWithinPartitions("id")
    )
    return stage(ordered.mapInArrow(write, MANIFEST), "manifest").df


def read_token_records(manifest: DataFrame, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every record; start counts the tokens of all records before it.

    ``ids`` is binary: unsigned 32-bit little-endian. Each file is read in
    pieces of a few megabytes, and a record whose checksum does not hold
    raises ValueError.
    """
    earlier = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file of up to 128 MB.
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for f in batch.to_pylist():
                with store.open_input_file(f"{path}/{f['file']}.idx") as source:
                    index = pa.ipc.open_file(source).read_all().to_pylist()
                with store.open_input_stream(f"{path}/{f['file']}.rec", buffer_size=1 << 20) as source:
                    rows, held = [], 0
                    for entry in index:
                        ids = _read_record(source, f["file"], f["width"])
                        rows.append((entry["id"], f["start"] + entry["first_token"], entry["n_tokens"], ids))
                        held += len(ids)
                        if held >= READ_BYTES:
                            yield _records(rows)
                            rows, held = [], 0
                    if rows:
                        yield _records(rows)

    # A number keeps the planner from merging these few small rows, each a whole file, into one task.
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "id long, start long, n_tokens long, ids binary")


def _read_record(source: pa.NativeFile, name: str, width: int) -> bytes:
    length, check = source.read(8), source.read(4)
    if struct.pack("<I", _masked(length)) != check:
        raise ValueError(f"damaged length in {name}")
    payload, check = source.read(struct.unpack("<Q", length)[0]), source.read(4)
    if struct.pack("<I", _masked(payload)) != check:
        raise ValueError(f"damaged record in {name}")
    return np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes()


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "ids"])


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the record files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = new_work_dir(spark, "tokens")
    manifest = write_token_records(read_table(spark, data_dir, "documents"), folder, tokenizer)
    records = read_token_records(manifest, folder)
    return records.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
