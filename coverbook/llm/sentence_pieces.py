"""Encode and decode documents with a SentencePiece model, without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    slice_by_size,
    decode_text_chunks,
)
from coverbook.llm.columns import text_bytes
from coverbook.llm.piece_codec import SentencePieceCodec


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a ``.model`` file as bytes from a Spark-readable URI or a local path."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``.

    ``lossless`` is true if decoding the ids reproduces the text. It is false if the model
    normalises the text or cannot represent one of its characters, or if the text contains U+2581,
    which decodes to a space. Null and empty texts have no pieces, long texts are not truncated,
    and control pieces are never emitted. Ties between segmentation paths go to the one with the
    longer final piece. Document ids pass through unchanged. Empty input gives empty output.
    Other columns are ignored, so their names cannot conflict.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast({"model": model})
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text).alias("text"))
    added_fields = StructType.fromDDL(
        "piece_ids array<int>, n_pieces bigint, lossless boolean"
    )
    schema = StructType([texts.schema["doc_id"], *added_fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(broadcast_model.value)
        for batch in batches:
            for rows, strings in decode_text_chunks(batch["text"]):
                ids, sizes = codec.encode(strings)
                encoded = to_list_array(ids, sizes)
                lossless = list(map(str.__eq__, codec.decode(encoded), strings))
                columns = [batch["doc_id"][rows], encoded, sizes, lossless]
                yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(encode, schema)


def decode_documents(
    encoded: DataFrame,
    model: bytes,
    doc_id: str = "doc_id",
    piece_ids: str = "piece_ids",
) -> DataFrame:
    """Decode each row's piece ids, returning ``doc_id`` and ``text``.

    Null and empty lists decode to an empty string. Control pieces are skipped, null or
    out-of-vocabulary ids become the model's unknown marker, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast({"model": model})
    ids = F.coalesce(F.col(piece_ids), F.array()).cast("array<bigint>")
    sequences = encoded.select(F.col(doc_id).alias("doc_id"), ids.alias("ids"))
    schema = StructType([sequences.schema["doc_id"]]).add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(broadcast_model.value)
        for batch in batches:
            for rows in slice_by_size(
                np.asarray(batch["ids"].value_lengths()), CHUNK_BYTES
            ):
                strings = pa.array(codec.decode(batch["ids"][rows]), pa.string())
                yield pa.record_batch([batch["doc_id"][rows], strings], schema.names)

    return sequences.mapInArrow(decode, schema)


def _get_cached_codec(cache: dict) -> SentencePieceCodec:
    """Return the codec cached in the broadcast value, creating it on first use.

    Workers keep broadcast values between tasks, so the codec and its word cache are reused.
    """
    if "codec" not in cache:
        cache["codec"] = SentencePieceCodec(cache["model"])
    return cache["codec"]
