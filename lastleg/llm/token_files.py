"""Store token ids as raw binary shards, indexed by a minimal perfect hash from document key to location.

    <folder>/shards/kind=ids/shard=<n>/        concatenated little-endian token ids, with no metadata
    <folder>/shards/kind=contents/shard=<n>/   table of contents: each document's id, length and checksum
    <folder>/index/part=<n>/                   key count, perfect hash seeds, and one record per slot
    <folder>/keys/                             all keys as Parquet, for enumerating documents
    <folder>/format.json                       metadata, written last to mark the output as complete

A key is a `doc_id` and a `copy` number, which is 0 unless ids are duplicated. One hash of the key selects the index
partition. A second is its fingerprint, which the perfect hash maps to a slot and which is stored there to reject
unknown keys. Reading a document therefore takes four small reads, regardless of corpus size.

Texts are shuffled once to range-partition them by id; tokens are never shuffled. Spark writes and commits all files, so
failed tasks leave no partial output. Range reads use `pyarrow.fs` on a mounted directory, HDFS or an object store.
"""

import json
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from lastleg.llm import perfect_hash
from lastleg.llm.batches import (
    to_binary_array,
    iter_group_slices,
    offsets,
    rebatch_by_bytes,
    to_utf8_bytes,
)
from lastleg.llm.documents import DOCUMENT_KEY, key_columns, text_or_empty
from lastleg.llm.steps import (
    LOW_FOOTPRINT_CONFIG,
    rank_within_group,
    checkpoint,
    with_prefix_sum,
)
from lastleg.llm.tokens import load_tokenizer, narrowest_id_type, shared_encoder
from lastleg.session import default_settings
from lastleg.sources.files import Location
from lastleg.sources.scratch import scratch_scope

_SIZE_DTYPE = np.dtype("<i8")
_TOC_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("checksum", "<u4")]
)
_LOCATION_FIELDS = [
    ("start", "<i8"),
    ("shard", "<i8"),
    ("offset", "<i8"),
    ("n_tokens", "<u4"),
    ("checksum", "<u4"),
]
_INDEX_RECORD_DTYPE = np.dtype([("fingerprint", "<i8"), *_LOCATION_FIELDS])
_KEY_SCHEMA = "doc_id long, copy long"

_SPARK_HASH_SEED = 42
_SHARDS_PER_TASK = 10**6
# Each document counts as at least this many tokens toward the shard size, which bounds the table of contents.
_MIN_TOKENS = 64
_MAX_KEYS_PER_PARTITION = 2**20
_TOKENS_PER_READ = 2**19


@dataclass(frozen=True)
class TokenFiles:
    """A fully written token dataset: its URI, token id dtype and size statistics."""

    uri: str
    id_type: str
    end_id: int
    documents: int
    tokens: int
    parts: int

    @classmethod
    def open(cls, uri: str) -> "TokenFiles":
        fs, path = _resolve_filesystem(f"{uri}/format.json")
        with fs.open_input_stream(path) as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """Read one document's token ids without Spark, for data loaders. Raises `KeyError` if the key is unknown."""
        found, records = self._locate(
            _spark_hash(doc_id, copy) % self.parts,
            np.array([_spark_hash(copy, doc_id)]),
        )
        if not found[0]:
            raise KeyError((doc_id, copy))
        return self._read({name: records[name] for name, _ in _LOCATION_FIELDS})

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.uri}/keys")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return `start` (the global token offset), `n_tokens` and `ids` for each `doc_id` and optional `copy`.

        `ids` holds little-endian uint32 values, regardless of the stored dtype. Unknown keys are dropped, and a
        checksum mismatch raises an error. Only keys and locations are shuffled.
        """

        def lookup_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys in (
                batch[rows]
                for batch in batches
                for rows in iter_group_slices(batch["part"].to_numpy())
            ):
                found, records = self._locate(
                    keys["part"][0].as_py(), keys["fingerprint"].to_numpy()
                )
                locations = {
                    name: records[name].astype(np.int64) for name, _ in _LOCATION_FIELDS
                }
                yield pa.record_batch(
                    {"doc_id": keys["doc_id"], "copy": keys["copy"], **locations}
                ).filter(found)

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_group_slices(
                    batch["shard"].to_numpy(),
                    batch["offset"].to_numpy() // _TOKENS_PER_READ,
                ):
                    locations = {
                        name: batch[name][rows].to_numpy()
                        for name, _ in _LOCATION_FIELDS
                    }
                    ids = to_binary_array(
                        self._read(locations).astype("<u4"),
                        offsets(locations["n_tokens"]),
                    )
                    yield batch[rows].select(
                        ["doc_id", "copy", "start", "n_tokens"]
                    ).append_column("ids", ids)

        copy_expr = "copy" if "copy" in keys_df.columns else "0"
        hashed_df = _with_key_hashes(
            keys_df.selectExpr(
                "bigint(doc_id) AS doc_id", f"bigint({copy_expr}) AS copy"
            ),
            self.parts,
        )
        location_schema = ", ".join(
            [_KEY_SCHEMA, *(f"{name} long" for name, _ in _LOCATION_FIELDS)]
        )
        locations_df = (
            hashed_df.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(lookup_locations, location_schema)
        )
        colocated_df = locations_df.repartition(
            "shard", expr(f"offset div {_TOKENS_PER_READ}")
        )
        output_schema = f"{_KEY_SCHEMA}, start long, n_tokens long, ids binary"
        return colocated_df.sortWithinPartitions("shard", "offset").mapInArrow(
            read_tokens, output_schema
        )

    def _locate(
        self, partition_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in one index partition, returning a match mask and the record in each key's slot."""
        file = self._file_in(f"index/part={partition_id}")
        if file is None:
            return np.zeros(len(fingerprints), bool), np.zeros(
                len(fingerprints), _INDEX_RECORD_DTYPE
            )
        with file:
            num_keys = int(_read_items(file, 0, _SIZE_DTYPE, np.array([0]))[0])
            seeds = _read_items(
                file,
                _SIZE_DTYPE.itemsize,
                perfect_hash.SEED_TYPE,
                perfect_hash.buckets(fingerprints, num_keys),
            )
            records_offset = (
                _SIZE_DTYPE.itemsize
                + perfect_hash.seed_count(num_keys) * perfect_hash.SEED_TYPE.itemsize
            )
            records = _read_items(
                file,
                records_offset,
                _INDEX_RECORD_DTYPE,
                perfect_hash.compute_slots(fingerprints, seeds, num_keys),
            )
        return records["fingerprint"] == fingerprints, records

    def _read(self, places: dict[str, np.ndarray]) -> np.ndarray:
        """Read nearby documents from one shard, verify their checksums and return their concatenated token ids."""
        shard = places["shard"][0]
        starts = places["offset"]
        ends = places["offset"] + places["n_tokens"]
        file = self._file_in(f"shards/kind=ids/shard={shard}")
        span_start = starts.min()
        if file is None:
            raise FileNotFoundError(f"shard {shard} of {self.uri} is missing")
        with file:
            span = _read_range(file, 0, np.dtype(self.id_type), span_start, ends.max())
        documents = [
            span[start:end]
            for start, end in zip(starts - span_start, ends - span_start)
        ]
        if list(map(zlib.crc32, documents)) != places["checksum"].tolist():
            raise OSError(f"shard {shard} of {self.uri} is damaged")
        return np.concatenate(documents)

    def _file_in(self, subdir: str) -> pa.NativeFile | None:
        fs, path = _resolve_filesystem(f"{self.uri}/{subdir}")
        file_infos = fs.get_file_info(FileSelector(path, allow_not_found=True))
        return next(
            (
                fs.open_input_file(info.path)
                for info in file_infos
                if info.base_name.startswith("part-")
            ),
            None,
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**26,
) -> TokenFiles:
    """Tokenize each `text` in full, append `end_id`, and write the token ids to a new folder ordered by `doc_id`.

    Token ids use two bytes if the vocabulary fits, otherwise four. Documents never span shards, and a shard rolls over
    once it reaches `shard_tokens`. Null or empty text produces only `end_id`. Every row is written: null ids sort last,
    and rows with a duplicate id get `copy` numbers 0, 1, ... in an order determined by their text. Other columns are
    ignored, and empty input produces an empty dataset. A very long text needs about 20x its size in worker memory.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    id_type = narrowest_id_type(
        load_tokenizer(Path(tokenizer_file).read_text("utf-8")), end_id
    )
    with scratch_scope(), default_settings(spark, LOW_FOOTPRINT_CONFIG):
        _write_shards(
            documents, f"{folder}/shards", tokenizer_file, end_id, id_type, shard_tokens
        )
        locations_df = _read_document_locations(
            spark, f"{folder}/shards/kind=contents", id_type
        )
        num_docs, num_tokens = locations_df.selectExpr(
            "count(*)", "coalesce(sum(n_tokens), 0)"
        ).first()
        num_partitions = max(
            math.isqrt(num_docs) // 8, math.ceil(num_docs / _MAX_KEYS_PER_PARTITION), 1
        )
        index_df = (
            _with_key_hashes(locations_df, num_partitions)
            .groupBy("part")
            .applyInArrow(_build_index_partition, "part long, content binary")
        )
        index_df.selectExpr("part", "string(content)").write.partitionBy("part").text(
            f"{folder}/index", "none"
        )
        locations_df.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    token_files = TokenFiles(
        target.address(), id_type, end_id, num_docs, num_tokens, num_partitions
    )
    metadata = {
        name: value for name, value in asdict(token_files).items() if name != "uri"
    }
    Location(spark, f"{folder}/format.json").create_text(json.dumps(metadata))
    return token_files


def _write_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_type: str,
    shard_tokens: int,
) -> None:
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_file)
    end_bytes = np.array([end_id], id_type).tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_position = 0
        for batch in rebatch_by_bytes(batches):
            ids, lengths = get_encoder().encode_documents(batch["text"], end_id)
            encoded = to_utf8_bytes(
                to_binary_array(ids.astype(id_type), offsets(lengths))
            )
            keys = [
                np.asarray(column)
                for column in (batch["doc_id"].fill_null(0), batch["doc_id"].is_valid())
            ]
            toc_entries = np.rec.fromarrays(
                [*keys, lengths, list(map(zlib.crc32, encoded))], dtype=_TOC_ENTRY_DTYPE
            )
            positions = next_position + offsets(np.maximum(lengths, _MIN_TOKENS))
            shard_ids = (
                batch["task"][0].as_py() * _SHARDS_PER_TASK
                + positions[:-1] // shard_tokens
            )
            next_position = positions[-1]
            for rows in iter_group_slices(shard_ids):
                toc_bytes = end_bytes.join(
                    entry.tobytes() for entry in toc_entries[rows]
                )
                columns = {
                    "kind": ["ids", "contents"],
                    "content": [b"".join(encoded[rows])[: -len(end_bytes)], toc_bytes],
                }
                yield pa.record_batch(
                    columns
                    | {
                        "shard": [shard_ids[rows.start]] * 2,
                        "filled": [positions[rows.start]] * 2,
                    }
                )

    # The row id breaks ties so that range partitioning can split large groups of identical rows.
    sort_keys = [col("doc_id").isNull(), *DOCUMENT_KEY, "row"]
    texts_df = documents.select(
        col("doc_id").cast("long"), *key_columns(), text_or_empty().alias("text")
    )
    texts_df = texts_df.withColumn("row", monotonically_increasing_id()).orderBy(
        *sort_keys
    )
    chunks_df = texts_df.selectExpr("doc_id", "text", "spark_partition_id() AS task")
    chunks_df = chunks_df.mapInArrow(
        encode_partition, "kind string, content binary, shard long, filled long"
    )
    output_df = chunks_df.sortWithinPartitions("kind", "shard", "filled").selectExpr(
        "kind", "shard", "string(content)"
    )
    # The text writer emits raw bytes followed by the line separator, which supplies the end id omitted from each chunk.
    writer = output_df.write.partitionBy("kind", "shard").options(
        encoding="ISO-8859-1", maxRecordsPerFile=0
    )
    writer.text(path, compression="none", lineSep=end_bytes.decode("latin-1"))


def _read_document_locations(spark: SparkSession, path: str, id_type: str) -> DataFrame:
    """Return each document's key and `_LOCATION_FIELDS` from the shards' tables of contents."""

    def parse_toc_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            entries = np.frombuffer(
                file["content"], [*_TOC_ENTRY_DTYPE.descr, ("end_id", id_type)]
            )
            doc_ids, lengths, checksums = (
                entries[name].astype(np.int64)
                for name in ("doc_id", "n_tokens", "checksum")
            )
            locations = [
                np.full(len(entries), file["shard"]),
                offsets(lengths)[:-1],
                lengths,
                checksums,
            ]
            yield pa.record_batch(
                [pa.array(doc_ids, mask=~entries["has_id"]), *locations],
                names=column_names,
            )

    column_names = ["doc_id", "shard", "offset", "n_tokens", "checksum"]
    if Location(spark, path).exists():
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .selectExpr("bigint(shard) AS shard", "content")
        )
    else:
        files_df = spark.range(0)
    locations_df = checkpoint(
        files_df.mapInArrow(
            parse_toc_entries, ", ".join(f"{name} long" for name in column_names)
        )
    )
    locations_df = with_prefix_sum(
        locations_df, ["shard", "offset"], col("n_tokens"), "start"
    )
    return checkpoint(rank_within_group(locations_df, "doc_id", ["start"], "copy"))


def _with_key_hashes(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    partition_expr = f"pmod(xxhash64(doc_id, copy), {num_partitions}) AS part"
    return keys_df.selectExpr(
        "*", partition_expr, "xxhash64(copy, doc_id) AS fingerprint"
    )


def _spark_hash(*values: int | None) -> int:
    """Reproduce Spark's `xxhash64` for long values. Each hash seeds the next, and nulls are skipped."""
    digest = _SPARK_HASH_SEED
    for value in values:
        if value is not None:
            digest = xxhash.xxh64_intdigest(np.array(value, "<i8").tobytes(), digest)
    return digest - 2**64 * (digest >> 63)


def _build_index_partition(places: pa.Table) -> pa.Table:
    records = np.rec.fromarrays(
        [places[name].to_numpy() for name in _INDEX_RECORD_DTYPE.names],
        dtype=_INDEX_RECORD_DTYPE,
    )
    records = records[np.argsort(records["fingerprint"])]
    seeds, slot_to_record = perfect_hash.build_perfect_hash(records["fingerprint"])
    content = b"".join(
        section.tobytes()
        for section in (
            np.array(len(records), _SIZE_DTYPE),
            seeds,
            records[slot_to_record],
        )
    )
    return pa.table({"part": places["part"][:1], "content": [content]})


def _read_items(
    file: pa.NativeFile, byte_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the items at `indices` from an on-disk array with a single range read that covers them all."""
    return _read_range(file, byte_offset, dtype, indices.min(), indices.max() + 1)[
        indices - indices.min()
    ]


def _read_range(
    file: pa.NativeFile, byte_offset: int, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(end - start) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
        ),
        dtype,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path. Hadoop URIs are unescaped and use `s3a` or `s3n` for S3."""
    if uri.startswith(("/", "file:")):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@="))
