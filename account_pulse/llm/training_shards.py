"""Write a corpus as pre-shuffled binary token shards.

Documents are sorted by a keyed hash, concatenated into one stream of token IDs and split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a *slot*, its position in the
training order, without materializing the permutation. Slot ranges are written as shards of fixed-size
records, so a trainer can read sequentially and resume at any slot with one seek. The output depends on
the documents and the layout, not on the partitioning.

The output directory contains ``manifest.json``, written last, and the run it points to: the shards and
an ``index`` table. A failed run leaves the previous manifest and its shards intact.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from hashlib import blake2b
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from urllib.parse import urlsplit
from uuid import uuid4
from zlib import crc32

import numpy as np
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from account_pulse.llm.bpe import BytePairTokenizer
from account_pulse.llm.tasks import select_id_and_text, map_partitions, splitmix64
from account_pulse.llm.vocabulary import TOKEN_ID_DTYPE
from account_pulse.operators.partitioning import get_shuffle_partitions
from account_pulse.sources import files

MANIFEST_FILE = "manifest.json"
END_OF_TEXT = "<|endoftext|>"
INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, ids_crc32 long, doc_ids array<long>"

_FEISTEL_ROUNDS = 8
_FRAGMENTS_PER_BATCH = 512


@dataclass(frozen=True)
class ShardLayout:
    """Sequence and shard sizes. ``key`` seeds the shuffle; use a different key for each epoch."""

    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    key: str = "epoch-0"

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.sequences_per_shard) < 1:
            raise ValueError("sequences and shards cannot be empty")


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` to their positions in the permutation of ``range(size)`` determined by ``key``.

    The Feistel network's domain is rounded up to a power of four. Out-of-range values are permuted
    again until they are in range (cycle walking), which takes fewer than four passes on average.
    """
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        blake2b(key.encode(), digest_size=8 * _FEISTEL_ROUNDS).digest(), "<u8"
    )
    positions = np.array(indices, np.uint64)
    if (positions >= size).any():
        raise ValueError(f"only numbers below {size} have a place")
    pending = np.arange(len(positions))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right + round_key) & mask)
        positions[pending] = (left << half_bits) | right
        pending = pending[positions[pending] >= size]
    return positions.astype(np.int64)


def write_training_shards(
    docs_df: DataFrame,
    tokenizer: BytePairTokenizer,
    output_dir: str,
    layout: ShardLayout = ShardLayout(),
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write shards to ``output_dir``, which must be accessible to all executors, and return their index.

    The index has one row per sequence: its ``slot``, its position in the stream (``sequence``), its
    ``shard`` and ``byte_offset``, the checksum of its stored bytes and the ``doc_ids`` it has tokens from.
    ``end_id``, by default the end-of-text token, terminates each document and pads the stream's last
    sequence; ``n_tokens`` excludes that padding. Token IDs use two bytes if the vocabulary fits, otherwise four.

    Null or empty text is encoded as just ``end_id``, and long documents span multiple sequences.
    Duplicate rows and rows with null IDs are all written; rows with the same ID are ordered by content.
    Empty input produces a manifest with no shards.
    """
    spark = docs_df.sparkSession
    file_system, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    output_dir = file_system.makeQualified(hadoop_path).toString()
    run_id = f"run-{uuid4().hex}"
    end_id = tokenizer.special_ids[END_OF_TEXT] if end_id is None else end_id
    dtype = "<u2" if max(tokenizer.size - 1, end_id) < 2**16 else "<u4"
    job = _ShardWriteJob(
        tokenizer,
        layout,
        end_id,
        dtype,
        get_shuffle_partitions(docs_df),
        f"{output_dir}/{run_id}",
    )

    sort_key = shiftrightunsigned(xxhash64(lit(layout.key), "doc_id"), 1)
    texts_df = select_id_and_text(docs_df, id_col, text_col).select(
        "doc_id", sort_key.alias("order"), "text"
    )
    encoded_df = map_partitions(
        texts_df,
        job.encode,
        "part int, order long, doc_id long, ids binary, before long, all long",
    )
    sorted_docs_df = encoded_df.repartitionById(job.parts, "part").sortWithinPartitions(
        "order", "doc_id", "ids"
    )
    fragments_df = map_partitions(
        sorted_docs_df.select("doc_id", "ids", "before", "all"),
        job.assign_slots,
        "part int, slot long, sequence long, offset long, ids binary, doc_ids array<long>",
    )
    sorted_fragments_df = (
        fragments_df.repartitionById(job.parts, "part")
        .sortWithinPartitions("slot", "offset")
        .drop("part")
    )
    map_partitions(sorted_fragments_df, job.write, INDEX_SCHEMA).write.parquet(
        f"{job.folder}/index"
    )

    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{job.folder}/index")
    num_sequences, num_tokens = index_df.agg(F.count("*"), F.sum("n_tokens")).first()
    metadata = {
        "run": run_id,
        "dtype": dtype,
        "end_id": end_id,
        "sequences": num_sequences,
        "tokens": num_tokens or 0,
    }
    files.write_text(
        spark,
        f"{output_dir}/{MANIFEST_FILE}",
        json.dumps(asdict(layout) | metadata, indent=2),
    )
    return index_df


def read_sequences(input_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require a Spark session."""
    file_system, root = _resolve_filesystem(input_dir)
    with file_system.open_input_stream(f"{root}/{MANIFEST_FILE}") as file:
        manifest = json.loads(file.read())
    stride = manifest["sequence_length"] * np.dtype(manifest["dtype"]).itemsize
    slot = first_slot
    while slot < manifest["sequences"]:
        shard, index_in_shard = divmod(slot, manifest["sequences_per_shard"])
        count = min(
            manifest["sequences_per_shard"] - index_in_shard,
            manifest["sequences"] - slot,
        )
        with file_system.open_input_file(
            _shard_path(f"{root}/{manifest['run']}", shard)
        ) as file:
            file.seek(index_in_shard * stride)
            for _ in range(count):
                yield np.frombuffer(
                    file.read(stride), manifest["dtype"], manifest["sequence_length"]
                )
        slot += count


@dataclass(frozen=True)
class _ShardWriteJob:
    """The three executor-side stages of a shard write. Each produces the same rows and files on retry."""

    tokenizer: BytePairTokenizer
    layout: ShardLayout
    end_id: int
    dtype: str
    parts: int
    folder: str

    def encode(self, docs: Iterator[tuple]) -> Iterator[tuple]:
        """Tokenize and range-partition documents, then emit the preceding and total token counts for each partition.

        The count rows go through the same shuffle and sort first, so the corpus is tokenized only once.
        """
        codec = _TokenIdCodec(self.dtype)
        end_bytes = np.array([self.end_id], TOKEN_ID_DTYPE).tobytes()
        token_counts = [0] * self.parts
        for doc_id, sort_key, encoded in self.tokenizer.encode_rows(docs):
            ids = np.frombuffer(encoded + end_bytes, TOKEN_ID_DTYPE)
            partition_id = sort_key * self.parts >> 63
            token_counts[partition_id] += len(ids)
            yield partition_id, sort_key, doc_id, codec.pack(ids), None, None
        if total_tokens := sum(token_counts):
            for partition_id, tokens_before in enumerate(
                accumulate(token_counts[:-1], initial=0)
            ):
                yield partition_id, None, None, None, tokens_before, total_tokens

    def assign_slots(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Split one partition of the token stream at sequence boundaries and assign each fragment its slot."""
        start_offset = total_tokens = 0
        for doc_id, ids, tokens_before, task_tokens in rows:
            if ids is not None:
                break
            start_offset = start_offset + tokens_before
            total_tokens = total_tokens + task_tokens
        else:
            return
        codec = _TokenIdCodec(self.dtype)
        num_sequences = -(total_tokens // -self.layout.sequence_length)
        num_shards = -(num_sequences // -self.layout.sequences_per_shard)
        fragments = self._cut(
            ((row[0], codec.unpack(row[1])) for row in chain([(doc_id, ids)], rows)),
            start_offset,
        )
        while batch := list(islice(fragments, _FRAGMENTS_PER_BATCH)):
            slots = permute(
                np.array([fragment[0] for fragment in batch]),
                num_sequences,
                self.layout.key,
            )
            for slot, (sequence, offset, ids, doc_ids) in zip(slots.tolist(), batch):
                partition_id = (
                    slot // self.layout.sequences_per_shard * self.parts // num_shards
                )
                yield partition_id, slot, sequence, offset, codec.pack(ids), doc_ids

    def _cut(self, docs: Iterable[tuple], start_offset: int) -> Iterator[tuple]:
        sequence, offset = divmod(start_offset, self.layout.sequence_length)
        remaining = self.layout.sequence_length - offset
        chunks = []
        doc_ids = []
        for doc_id, ids in docs:
            while len(ids):
                chunks.append(ids[:remaining])
                doc_ids.append(doc_id)
                ids = ids[remaining:]
                remaining = remaining - len(chunks[-1])
                if not remaining:
                    yield sequence, offset, np.concatenate(chunks), doc_ids
                    sequence = sequence + 1
                    offset = 0
                    remaining = self.layout.sequence_length
                    chunks = []
                    doc_ids = []
        if chunks:
            yield sequence, offset, np.concatenate(chunks), doc_ids

    def write(self, fragments: Iterator[tuple]) -> Iterator[tuple]:
        """Write shards and yield their index rows. Each shard goes to a temporary file, renamed once complete."""
        (file_system, root), codec = _resolve_filesystem(self.folder), _TokenIdCodec(
            self.dtype
        )
        file_system.create_dir(root)
        for shard, rows in groupby(
            fragments, lambda row: row[0] // self.layout.sequences_per_shard
        ):
            temp_path = f"{root}/_attempt-{uuid4().hex}"
            with file_system.open_output_stream(temp_path, buffer_size=2**20) as file:
                for (slot, sequence), sequence_fragments in groupby(
                    rows, itemgetter(0, 1)
                ):
                    record, num_tokens, doc_ids = (
                        np.full(self.layout.sequence_length, self.end_id, self.dtype),
                        0,
                        [],
                    )
                    for (
                        _,
                        _,
                        offset,
                        compressed,
                        fragment_doc_ids,
                    ) in sequence_fragments:
                        ids = codec.unpack(compressed)
                        record[offset : offset + len(ids)] = ids
                        num_tokens += len(ids)
                        doc_ids += fragment_doc_ids
                    file.write(record)
                    byte_offset = slot % self.layout.sequences_per_shard * record.nbytes
                    yield slot, sequence, shard, byte_offset, num_tokens, crc32(
                        record
                    ), doc_ids
            file_system.move(temp_path, _shard_path(root, shard))


class _TokenIdCodec:
    """Zstandard codec for shuffled token IDs. Spark's shuffle codec has no entropy coder and compresses them poorly."""

    def __init__(self, dtype: str) -> None:
        self._dtype = dtype
        self._packer = zstandard.ZstdCompressor(3)
        self._unpacker = zstandard.ZstdDecompressor()

    def pack(self, ids: np.ndarray) -> bytes:
        return self._packer.compress(ids.astype(self._dtype, copy=False).tobytes())

    def unpack(self, compressed: bytes) -> np.ndarray:
        return np.frombuffer(self._unpacker.decompress(compressed), self._dtype)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    # Hadoop's S3 connector uses s3a://, but PyArrow expects s3://.
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"
