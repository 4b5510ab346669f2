"""Write tokenised documents as flat binary files, and read them back by memory map.

A folder of token files holds, for each part:

- ``<part>.tokens``: the token ids of its documents, end to end, as little-endian
  unsigned integers of 2 or 4 bytes, whichever the vocabulary needs;
- ``<part>.offsets``: for each document the place of its first id in the file of tokens,
  and at the end the number of ids, as 64-bit integers;
- ``<part>.ids``: the documents' ids as 64-bit integers.

Parts follow each other in ascending order of document ids.  The Parquet table
``manifest`` names the files of each part and its base, the number of ids in all parts
before it, so that base plus offset is a document's place in the whole collection.  The
bases are the prefix sums of the parts' counts; no part waits for another to be written.

Each attempt of a task writes under a name of its own, and the manifest names the files
of the attempts that succeeded, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulse.llm.words import utf8

END_ID = 1
#: Stands for a null id in the file of ids.
NO_ID = -(1 << 63)
#: Characters that are encoded at once.
BATCH_CHARACTERS = 1 << 20
#: Words whose ids a worker process keeps at most.
WORDS_KEPT = 1 << 20
#: New words encoded as one line: a long line takes more time for each of its words.
_WORDS_AT_ONCE = 1 << 9
#: Encoders of this process with the words they know, by tokenizer.
_ENCODERS: dict[tuple[str, int], _WordEncoder] = {}
_MANIFEST = "file string, documents long, tokens long, width int"


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a folder, given as a path or as a URI."""
    if not urlsplit(path).scheme:
        path = "file://" + os.path.abspath(path)
    elif path.startswith("file:"):
        path = "file://" + urlsplit(path).path
    return pafs.FileSystem.from_uri(path)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    words_apart: bool = False,
    keep_words: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenise whole texts and write them to a new ``folder`` in order of their ids.

    ``end_id`` is added to every document; a null text is that id alone.  Set
    ``words_apart`` for tokenizers that drop white space and never join across it: each
    word is then encoded once and looked up when it comes again.  With ``keep_words`` a worker
    process keeps these words for its next parts, which is faster; without, it gives their
    memory, up to some hundred megabytes, back to other work.  Null ids come
    first, and repeated ids are kept, ordered by text.  ``folder`` is any place that all
    executors can write to: a shared path or a URI of a file system that pyarrow knows.
    """
    files, path = open_folder(folder)
    files.create_dir(path)
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    parts = rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(
        F.col("id").asc_nulls_first(), "text"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _write_part(batches, folder, tokenizer_file, end_id, words_apart, keep_words)

    written = f"{folder.rstrip('/')}/written"
    spark = docs.sparkSession
    first = "first_id long, " + _MANIFEST
    parts.mapInArrow(write, first).write.parquet(written)
    # Parts don't overlap, except that equal ids are all in one part.
    order = Window.orderBy(F.col("first_id").asc_nulls_first())
    base = F.sum("tokens").over(order) - F.col("tokens")
    table = spark.read.schema(first).parquet(written).withColumn("base", base)
    table.coalesce(1).write.parquet(f"{folder.rstrip('/')}/manifest")


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer_file: str,
    end_id: int,
    words_apart: bool,
    keep_words: bool,
) -> Iterator[pa.RecordBatch]:
    """Write the files of one part and return its line of the manifest, if it has rows."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    encode = partial(_encode_texts, tokenizer, width)
    if words_apart:
        encode = _WordEncoder(tokenizer, width)
        if keep_words:
            encode = _ENCODERS.setdefault((tokenizer_file, width), encode)
    end = end_id.to_bytes(width, "little")
    files, path = open_folder(folder)
    name = f"part-{uuid.uuid4().hex}"
    sizes, ids = [], []
    with files.open_output_stream(f"{path}/{name}.tokens") as out:
        for batch in batches:
            ids += [NO_ID if i is None else i for i in batch.column(0).to_pylist()]
            for texts in _slices(utf8(batch.column(1))):
                for ids_of_text in encode(texts):
                    sizes.append(len(ids_of_text) // width + 1)
                    out.write(ids_of_text + end)
    if not ids:
        files.delete_file(f"{path}/{name}.tokens")
        return
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<i8")
    for kind, values in (("offsets", offsets), ("ids", np.array(ids, "<i8"))):
        with files.open_output_stream(f"{path}/{name}.{kind}") as out:
            out.write(values.tobytes())
    line = [None if ids[0] == NO_ID else ids[0], name, len(ids), int(offsets[-1]), width]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([v], k) for v, k in zip(line, kinds, strict=True)],
        ["first_id", "file", "documents", "tokens", "width"],
    )


def _encode_texts(tokenizer, width: int, texts: list[bytes]) -> list[bytes]:
    """Token ids of each text, as little-endian integers of ``width`` bytes."""
    encoded = tokenizer.encode_batch_fast(
        [text.decode("utf-8") for text in texts], add_special_tokens=False
    )
    return [np.array(e.ids, f"<u{width}").tobytes() for e in encoded]


class _WordEncoder:
    """Encodes texts word by word, each word once for as long as it is kept."""

    def __init__(self, tokenizer, width: int):
        self.tokenizer, self.kind = tokenizer, f"<u{width}"
        self.forget()

    def forget(self) -> None:
        #: Number of each word, given when it is first looked up.
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        #: Ids of all words end to end, and where each word's ids begin.
        self.ids, self.starts = np.zeros(0, self.kind), np.zeros(1, np.int64)

    def __call__(self, texts: list[bytes]) -> Iterator[bytes]:
        # A call that failed midway leaves numbers without ids.
        if len(self.numbers) > WORDS_KEPT or len(self.numbers) != len(self.starts) - 1:
            self.forget()
        known = len(self.numbers)
        words = [text.split() for text in texts]
        numbers = np.fromiter(
            map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64
        )
        new = list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]
        if new:
            self._learn(new)
        begin = self.starts[numbers]
        sizes = self.starts[numbers + 1] - begin
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])
        ids = self.ids[places]
        cuts = ends[np.cumsum([0, *map(len, words)])].tolist()
        return (ids[a:b].tobytes() for a, b in pairwise(cuts))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words in lines, as a call for each would cost more than its encoding.

        A token belongs to the word that holds its first character.
        """
        ids, starts, known = [self.ids], [self.starts], len(self.ids)
        for at in range(0, len(words), _WORDS_AT_ONCE):
            line = [word.decode("utf-8") for word in words[at : at + _WORDS_AT_ONCE]]
            encoded = self.tokenizer.encode(" ".join(line), add_special_tokens=False)
            first = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
            word_ends = np.cumsum([len(word) + 1 for word in line])
            starts.append(known + np.searchsorted(first, word_ends))
            ids.append(np.array(encoded.ids, self.kind))
            known += len(encoded)
        self.starts, self.ids = np.concatenate(starts), np.concatenate(ids)


def _slices(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """Runs of texts of at most ``BATCH_CHARACTERS`` together, or one longer text."""
    run, size = [], 0
    for text in texts:
        text = text or b""
        if run and size + len(text) > BATCH_CHARACTERS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def map_file(folder: str, name: str, kind: str) -> np.ndarray:
    """Contents of a flat file: memory-mapped on a local path, else read from the store."""
    files, path = open_folder(folder)
    if isinstance(files, pafs.LocalFileSystem):
        if os.path.getsize(f"{path}/{name}") == 0:
            return np.zeros(0, kind)
        return np.memmap(f"{path}/{name}", kind, "r")
    with files.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document in the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the checksum
    of the document's ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(f"first_id long, {_MANIFEST}, base long").parquet(
        f"{folder.rstrip('/')}/manifest"
    )
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens = map_file(folder, f"{part['file']}.tokens", f"<u{part['width']}")
                offsets = map_file(folder, f"{part['file']}.offsets", "<i8")
                ids = map_file(folder, f"{part['file']}.ids", "<i8")
                sums = [
                    zlib.crc32(tokens[a:b].astype("<u4").tobytes())
                    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64(), mask=ids == NO_ID),
                        pa.array(offsets[:-1] + part["base"], pa.int64()),
                        pa.array(np.diff(offsets), pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names,
                )

    # One task for each part: a part is as much as one task has written.
    parts = max(1, manifest.count())
    return manifest.repartition(parts, "file").mapInArrow(
        read, ", ".join(f"{name} long" for name in names)
    )
