"""Token ids as flat binary files with 64-bit document offsets, written and read in parallel.

Layout of a folder: for each shard ``<name>.ids`` holds the token ids of its documents one
after the other, as little-endian unsigned integers of 2 bytes, or 4 where the vocabulary
needs them. ``<name>.offsets`` holds pairs of 64-bit integers: a document's id and the
position in the shard just after its last token. ``index`` is a Parquet table with a row for
each shard: its place in the order, document and token counts, and its base, the number of
tokens in all shards before it (a prefix sum). Documents are in ascending order of their id.

A task writes its shard under a name of its own and reports it; only reported shards enter
the index. So a task that is run again after a lost executor leaves nothing twice.

Odd rows: a null or empty text gives the end token alone. Documents without an id come
first and keep a null id. Rows that repeat are written as often as they come. An empty table
gives an empty index.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swaykit.llm.text import slices
from swaykit.llm.word_cache import WordCache, ragged

NO_ID = np.iinfo(np.int64).min
WORDS_AT_ONCE = 2000
READ_TOKENS = 1 << 20
SHARD = "first_id bigint, shard string, width int, documents bigint, tokens bigint"


def encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Ids of distinct words, encoded by the library in lines of many words.

    A token belongs to the word in which it starts.
    """
    ids, counts = [], []
    for i in range(0, len(words), WORDS_AT_ONCE):
        line = words[i:i + WORDS_AT_ONCE]
        coded = tokenizer.encode(" ".join(line), add_special_tokens=False)
        ids.append(np.array(coded.ids, np.int64))
        ends = np.cumsum([len(w) + 1 for w in line])
        starts = np.array([span[0] for span in coded.offsets], np.int64)
        counts.append(np.diff(np.searchsorted(starts, ends), prepend=0))
    return ragged(np.concatenate(ids), np.concatenate(counts))


@functools.cache
def encoder(tokenizer_file: str) -> tuple[WordCache, int]:
    """One encoder per worker process and tokenizer, and the size of its vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (WordCache(functools.partial(encode_words, tokenizer)),
            tokenizer.get_vocab_size(with_added_tokens=True))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the tokens of every document, each followed by ``end_id``, to ``folder``.

    ``tokenizer_file`` names a tokenizer that drops white space between words. ``folder`` is
    new and reachable by all executors; any file system that Arrow can open will do.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = encoder(tokenizer_file)
        width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        shard, first, documents, tokens = uuid.uuid4().hex, None, 0, 0
        ids_file = offsets_file = None
        for batch in batches:
            if ids_file is None:
                system.create_dir(root, recursive=True)
                ids_file = system.open_output_stream(f"{root}/{shard}.ids")
                offsets_file = system.open_output_stream(f"{root}/{shard}.offsets")
                first = batch.column(0)[0].as_py()
            keys = pc.fill_null(batch.column(0), NO_ID).to_numpy()
            done = 0
            for texts in slices(pc.fill_null(batch.column(1), "")):
                coded = encode(texts)
                ends = coded.offsets.to_numpy()[1:].astype(np.int64)
                values = np.insert(coded.values.to_numpy(), ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                ids_file.write(values.astype(f"<u{width}").tobytes())
                rows = np.stack([keys[done:done + len(ends)], tokens + ends], axis=1)
                offsets_file.write(rows.astype("<i8").tobytes())
                done, documents, tokens = done + len(ends), documents + len(ends), tokens + int(ends[-1])
        if ids_file is not None:
            ids_file.close()
            offsets_file.close()
            yield pa.RecordBatch.from_pylist(
                [{"first_id": first, "shard": shard, "width": width, "documents": documents,
                  "tokens": tokens}],
                pa.schema([("first_id", pa.int64()), ("shard", pa.string()), ("width", pa.int32()),
                           ("documents", pa.int64()), ("tokens", pa.int64())]))

    value = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    shards = (value.repartitionByRange("key").sortWithinPartitions("key", "text")
              .mapInArrow(write, SHARD))
    shards.write.parquet(f"{folder}/shards")
    # Shards hold ranges of ids, so their first ids give the order. One row stands for many
    # megabytes of tokens, which keeps this running total small.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "shard").rowsBetween(
        Window.unboundedPreceding, -1)
    shards = docs.sparkSession.read.schema(SHARD).parquet(f"{folder}/shards")
    (shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files: doc_id, start, n_tokens and ids for each document.

    ``start`` counts the tokens of all documents before it. ``ids`` are the document's own
    as little-endian unsigned 32-bit integers. Files on a mounted disk are memory-mapped.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        mounted = isinstance(system, pyarrow.fs.LocalFileSystem)
        open_file = pa.memory_map if mounted else system.open_input_file
        for shard in (row for batch in batches for row in batch.to_pylist()):
            path, width = f"{root}/{shard['shard']}", shard["width"]
            with open_file(f"{path}.offsets") as f:
                rows = np.frombuffer(f.read(), "<i8").reshape(-1, 2)
            ends = rows[:, 1]
            starts = np.concatenate([[0], ends[:-1]])
            with open_file(f"{path}.ids") as f:
                first = 0
                while first < len(ends):
                    last = max(int(np.searchsorted(ends, starts[first] + READ_TOKENS, "right")), first + 1)
                    size = int(ends[last - 1] - starts[first])
                    ids = np.frombuffer(f.read(size * width), f"<u{width}").astype("<u4")
                    bounds = np.append(starts[first:last], ends[last - 1]) - starts[first]
                    keys = rows[first:last, 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_ID), pa.array(starts[first:last] + shard["base"]),
                         pa.array(np.diff(bounds)),
                         pa.Array.from_buffers(pa.binary(), last - first, [
                             None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    index = spark.read.schema(f"{SHARD}, base bigint").parquet(f"{folder}/index")
    # One shard to a task: a row of the index stands for a whole file.
    return (index.repartitionByRange(max(1, index.count()), "base")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
