"""Token files for training: equal-length sequences in Arrow files.

Each document's token numbers end with one separator; documents follow each other by
ascending id and the stream is cut into sequences of one length. A file holds record batches of
fixed-size lists without compression: a reader that maps it into memory gets any sequence and
its mask by position, without copying. Only a file's last sequence is padded; the mask
is false there. A third column tells which documents end in a sequence, and where.

Tasks write their files under new names, and a manifest lists those of finished tasks. A
task that is run again leaves at most a file that no manifest names.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrivals_warehouse.llm.byte_pairs import small_batches
from arrivals_warehouse.llm.storage import stored
from arrivals_warehouse.session import new_output_dir

#: Sequences in a record batch, and words in a generation of those whose tokens a worker remembers.
BATCH_SEQUENCES = 64
MOST_WORDS = 600_000


class WordTokens:
    """Encodes texts from the remembered tokens of their words.

    A byte-level vocabulary never joins a word with the space after it, so a text's
    tokens are those of its words, each with the space before it. Texts where white space
    stands otherwise than singly between words are encoded whole.

    Words are remembered in two generations. When the younger one is full it becomes the older one, and that is
    forgotten but for the words that are met again; so frequent words stay known however many rare ones pass by.
    """

    def __init__(self, definition: str, most_words: int = MOST_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        size = max(vocabulary.values()) + 1
        self.type = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
        self.spaced = np.zeros(size, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()

    def learn(self, words: set[str]) -> None:
        """Remember the tokens of words with a space before each, but for those with white space at an edge."""
        again = {w: self.older[w] for w in words if w in self.older}
        self.known |= again
        new = [w for w in words if w and w not in again and not w[0].isspace() and not w[-1].isspace()]
        for group in (new[at : at + 1000] for at in range(0, len(new), 1000)):
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(group)], add_special_tokens=False)[0].ids, self.type)
            data, cuts = ids.tobytes(), (np.append(np.flatnonzero(self.spaced[ids]), len(ids)) * self.type.itemsize).tolist()
            self.known.update(zip(group, (data[a:b] for a, b in pairwise(cuts)), strict=True))

    def tokens_of(self, text: str) -> bytes:
        """The tokens of a text: its words are looked up, and only those not known yet are encoded."""
        if len(self.known) > self.most_words:
            self.known, self.older = {}, self.known
        first, *words = text.split(" ")
        found = list(map(self.known.get, words))
        missing = [k for k, tokens in enumerate(found) if tokens is None]
        self.learn({words[k] for k in missing})
        for k in missing:
            found[k] = self.known.get(words[k])
        if first[-1:].isspace() or any(found[k] is None for k in missing):
            return self.whole(text)
        return b"".join([self.whole(first), *found])

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self.tokens_of(text) for text in texts]


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """One encoder for each worker process, which keeps its words from task to task."""
    return WordTokens(definition)


def file_schema(kind: pa.DataType, length: int) -> pa.Schema:
    ends = pa.list_(pa.struct([("document", pa.int64()), ("end", pa.int32())]))
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", ends)])


def sequences(ids: np.ndarray, real: int, documents: pa.Array, ends: np.ndarray, length: int) -> pa.RecordBatch:
    """Whole sequences with the documents that end in them; ends count from the first sequence."""
    rows = np.searchsorted(ends, np.arange(0, len(ids) + 1, length), "right").astype(np.int32)
    inside = pa.StructArray.from_arrays([documents, pa.array(((ends - 1) % length + 1).astype(np.int32))], ["document", "end"])
    mask = pa.array(np.arange(len(ids)) < real)
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(ids), length), pa.FixedSizeListArray.from_arrays(mask, length), pa.ListArray.from_arrays(rows, inside)]
    return pa.RecordBatch.from_arrays(columns, schema=file_schema(columns[0].type.value_type, length))


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, length: int = 2048, separator: int = 0, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write them by ascending id as token files under folder.

    tokenizer is the JSON definition of a byte-level tokenizer, folder a place that all
    executors reach. Returns the manifest: file, part (the order of files), n_ids and start, the
    number of tokens in earlier files. Null texts count as empty, and a null id comes first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokens(tokenizer)
        end_mark = np.array([separator], own.type).tobytes()
        files, root = pa.fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pa.fs.LocalFileSystem(), folder)
        files.create_dir(root, recursive=True)
        name = f"tokens-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.arrow"
        width = length * BATCH_SEQUENCES
        ids, docs, ends, total = np.zeros(0, own.type), pa.array([], pa.int64()), np.zeros(0, np.int64), 0
        with files.open_output_stream(f"{root}/{name}") as out, pa.ipc.new_file(out, file_schema(pa.from_numpy_dtype(own.type), length)) as file:
            for batch in small_batches(batches, text):
                coded = own.encode([t or "" for t in batch.column(text).to_pylist()])
                sizes = np.array([len(c) for c in coded]) // own.type.itemsize + 1
                docs = pa.concat_arrays([docs, batch.column(id_column).cast(pa.int64())])
                ends = np.concatenate([ends, len(ids) + np.cumsum(sizes)])
                ids = np.concatenate([ids, np.frombuffer(end_mark.join([*coded, b""]), own.type)])
                total += int(sizes.sum())
                while len(ids) >= width:
                    done = int(np.searchsorted(ends, width, "right"))
                    file.write_batch(sequences(ids[:width], width, docs[:done], ends[:done], length))
                    ids, docs, ends = ids[width:], docs[done:], ends[done:] - width
            if len(ids):
                padded = np.concatenate([ids, np.zeros(-len(ids) % length, own.type)])
                file.write_batch(sequences(padded, len(ids), docs, ends, length))
        if total:
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n_ids": [total]})

    ordered = documents.select(id_column, text).repartitionByRange(id_column).sortWithinPartitions(id_column)
    manifest = stored(ordered.mapInArrow(write, "file string, part int, n_ids long"), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """A token file; a local one is mapped into memory, so its sequences are read without a copy."""
    if "://" in path and not path.startswith("file:"):
        files, place = pa.fs.FileSystem.from_uri(path)
        return pa.ipc.open_file(files.open_input_file(place))
    return pa.ipc.open_file(pa.memory_map("/" + path.removeprefix("file:").lstrip("/")))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, pa.Array]:
    """The ids and the mask of one sequence of an open file."""
    row = file.get_batch(number // BATCH_SEQUENCES).slice(number % BATCH_SEQUENCES, 1)
    return row.column("ids").flatten().to_numpy(), row.column("mask").flatten()


def read_token_files(manifest: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents in token files: id, start (tokens of all documents before it) and ids.

    ids holds unsigned 32-bit little-endian numbers, with the separator.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
            file, rest = open_file(path), np.zeros(0, np.uint32)
            for k in range(file.num_record_batches):
                batch = file.get_batch(k)
                length = batch.schema.field("ids").type.list_size
                ids = np.concatenate([rest, batch.column("ids").flatten().to_numpy().astype(np.uint32)])
                lists = batch.column("documents")
                inside, rows = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                ends = len(rest) + rows * length + inside.field("end").to_numpy()
                offsets = np.concatenate([[0], ends]).astype(np.int64)
                used = ids[: offsets[-1]]
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets * 4), pa.py_buffer(used)])
                yield pa.RecordBatch.from_arrays([inside.field("document"), pa.array(start + offsets[:-1]), data.cast(pa.binary())], names=[id_column, "start", "ids"])
                rest, start = ids[offsets[-1] :], start + int(offsets[-1])

    # A number of partitions that is asked for stays, though the rows with the files' names are few and small.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file", "start").repartition(tasks, "file").mapInArrow(read, f"`{id_column}` long, start long, ids binary")


def token_folder(documents: DataFrame) -> str:
    """A new shared folder for token files."""
    return new_output_dir(documents.sparkSession, "tokens")
