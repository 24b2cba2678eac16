"""Store a tokenized corpus as one stream of token ids, in shards searchable without decoding.

Each shard is a single-row, zstd-compressed Parquet file containing a wavelet matrix of token ids
and the metadata of their documents. Spark commits the files, so a retried task leaves no partial
output. Each shard records its offset within its write partition (``part``); global offsets are
computed from the partition sizes when the store is opened.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.expressions import array_literal
from airtally.llm.arrays import get_list_offsets, lengths_to_offsets
from airtally.llm.bpe import broadcast_tokenizer
from airtally.llm.columns import distribute_package, iter_batch_slices, sanitize_text
from airtally.llm.library_encoder import load_encoder
from airtally.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 2_000_000
_SHARD_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet array<int>, bits binary, ranks binary"
)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenStore":
    """Tokenize each full ``text``, append ``eos_id``, and write the ids in ``doc_id`` order.

    ``path`` must not already exist. A shard ends after the document that brings it to at least
    ``shard_tokens`` tokens, so documents are never split. Null or empty text is stored as just the
    EOS token. A null ``doc_id`` sorts first, and rows with duplicate ``doc_id`` values are all
    kept, ordered by text hash. Empty input produces an empty store. Other columns are not read.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            ids = load_encoder(tokenizer.value).encode(batch["text"])
            yield batch.drop_columns("text").append_column("ids", ids)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for shard_docs in _chunk_by_token_count(
            encode_documents(batches), shard_tokens
        ):
            shard = _build_shard_row(shard_docs, start, eos_id)
            start += shard["n_tokens"][0].as_py()
            yield shard

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    (
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(build_shards, _SHARD_SCHEMA)
        .write.options(compression="zstd", maxRecordsPerFile=1)
        .parquet(path)
    )
    return TokenStore(spark, path)


def _chunk_by_token_count(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    """Chunk consecutive documents, flushing once ``target_tokens`` is reached (including EOS)."""
    buffer, remaining = [], target_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(
                pc.list_value_length(batch["ids"]).to_numpy() + 1
            )
            num_rows = min(
                np.searchsorted(cumulative_tokens, remaining) + 1, len(batch)
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - cumulative_tokens[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], target_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_shard_row(shard_docs: pa.Table, start: int, eos_id: int) -> pa.RecordBatch:
    ids = shard_docs["ids"].combine_chunks()
    offsets = get_list_offsets(ids)
    matrix = WaveletMatrix.of(np.insert(ids.flatten().to_numpy(), offsets[1:], eos_id))
    bits, ranks = matrix.to_bytes()
    return pa.record_batch(
        {
            "part": shard_docs["part"].chunk(0)[:1],
            "start": [start],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array(
                [shard_docs["doc_id"].to_pylist()], pa.list_(pa.int64())
            ),
            "doc_lengths": [np.diff(offsets) + 1],
            "alphabet": [matrix.alphabet],
            "bits": [bits],
            "ranks": [ranks],
        }
    )


@dataclass(frozen=True)
class _Shard:
    """A deserialized shard: its global start position, document ids and offsets, and token ids."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        matrix = WaveletMatrix.from_bytes(
            row["n_tokens"].as_py(),
            row["alphabet"].values.to_numpy(),
            row["bits"].as_buffer(),
            row["ranks"].as_buffer(),
        )
        offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        return cls(row["start"].as_py(), row["doc_ids"].values, offsets, matrix)

    def located(self, positions: np.ndarray) -> dict:
        """Map shard-local ``positions`` to global positions and document ids."""
        doc_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
        }


class TokenStore:
    """Reader for the output of :func:`write_token_store`. Positions are global token offsets."""

    def __init__(self, spark: SparkSession, path: str):
        distribute_package(spark)
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        # Collects only one row per write partition.
        part_sizes = dict(shards.groupBy("part").sum("n_tokens").collect())
        ordered_sizes = (
            part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))
        )
        part_offsets = array_literal(
            list(itertools.accumulate(ordered_sizes, initial=0)), "long"
        )
        self._shards = shards.withColumn(
            "start", F.get(part_offsets, "part") + F.col("start")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""

        def decode_documents(shard: _Shard) -> dict:
            ids = np.split(shard.matrix.unpack().astype("<u4"), shard.offsets[1:-1])
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": [document.tobytes() for document in ids],
            }

        return _query_shards(
            self._shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``token`` for each position in ``[start, stop)``."""

        def read_range(shard: _Shard) -> dict:
            local_start, local_stop = np.clip(
                [start - shard.start, stop - shard.start], 0, shard.matrix.length
            )
            positions = np.arange(local_start, local_stop)
            return shard.located(positions) | {"token": shard.matrix.access(positions)}

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return _query_shards(
            self._shards.filter(overlaps),
            read_range,
            "position long, doc_id long, token int",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each distinct ``token`` in ``tokens``."""
        token_ids = np.unique(np.array(tokens, np.int32))

        def count_in_shard(shard: _Shard) -> dict:
            return {
                "token": token_ids,
                "found": np.fromiter(map(shard.matrix.count, token_ids), "int64"),
            }

        shard_counts = _query_shards(
            self._shards, count_in_shard, "token int, found long"
        )
        return shard_counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of ``token``."""

        def find_in_shard(shard: _Shard) -> dict:
            return shard.located(shard.matrix.occurrences(token))

        matching_shards = self._shards.filter(F.array_contains("alphabet", token))
        return _query_shards(
            matching_shards, find_in_shard, "position long, doc_id long"
        )


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(query_fn(_Shard.of(row)))

    return shards.mapInArrow(read_shards, schema)
