"""Text embedding operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.sql_text import quote
from smeltery.functions.text import words

# Takes a batch of texts and returns one vector for each.
Embedder = Callable[[list[str]], Sequence[Sequence[float]]]

_BUCKET_NAMES = [f"{bucket:02x}" for bucket in range(256)]


def embed_text(
    df: DataFrame, column: str, embedder: Embedder | None = None, batch_size: int = 64
) -> DataFrame:
    """Add or replace ``embedding``, a float array for the full text in ``column``. Null text gives a null embedding.

    ``embedder`` runs on the executors and receives up to ``batch_size`` distinct texts per call. A failed
    batch is retried one text at a time, and a text that still fails gets an ``embedding_error`` instead of a vector.
    Without an embedder, the vector holds word counts hashed into 256 buckets, which requires no Python UDF.
    """
    text = F.col(quote(column))
    if embedder is not None:
        result_struct = _embedding_udf(embedder, batch_size)(text)
        return df.drop("embedding", "embedding_error").select(
            "*", F.inline(F.array(result_struct))
        )

    # A word's bucket is the first 32 bits of its MD5 modulo 256: the seventh and eighth hex digits.
    buckets = F.transform(
        words(F.coalesce(text, F.lit(""))), lambda word: F.substring(F.md5(word), 7, 2)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        _BUCKET_NAMES, "_buckets", "_counts"
    )
    return (
        vectorizer.transform(df.withColumn("_buckets", buckets))
        .withColumn(
            "embedding", F.when(text.isNotNull(), vector_to_array("_counts", "float32"))
        )
        .drop("_buckets", "_counts")
    )


def to_sparse_embeddings(df: DataFrame, id_column: str) -> DataFrame:
    """Explode embeddings into sparse form, with one row per non-zero element."""
    return df.select(
        id_column, F.posexplode("embedding").alias("bucket", "weight")
    ).filter("weight != 0")


def _embedding_udf(embedder: Embedder, batch_size: int):
    def embed_with_retry(
        texts: Sequence[str],
    ) -> list[tuple[np.ndarray | None, bytes | None]]:
        try:
            vectors = zip(texts, embedder(list(texts)), strict=True)
            return [
                (None if vector is None else np.fromiter(vector, np.float32), None)
                for _, vector in vectors
            ]
        except Exception as error:
            if len(texts) == 1:
                return [
                    (
                        None,
                        (str(error) or type(error).__name__).encode(errors="replace"),
                    )
                ]
            return [result for text in texts for result in embed_with_retry([text])]

    def embed(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        results = [
            result
            for batch in batched(encoded.dictionary.to_pylist(), batch_size)
            for result in embed_with_retry(batch)
        ]
        result_type = pa.struct(
            {"embedding": pa.list_(pa.float32()), "embedding_error": pa.string()}
        )
        return pa.array([*results, (None, None)], result_type).take(
            encoded.indices.fill_null(len(results))
        )

    # Marked non-deterministic so that the optimizer never evaluates a paid call twice.
    return F.arrow_udf(
        embed, "embedding array<float>, embedding_error string"
    ).asNondeterministic()
