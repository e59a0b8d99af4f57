"""Token counts of documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sessionrec.llm.pieces import encoder
from sessionrec.sources.tables import read_table


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. Pieces are counted once for each
    distinct pre-token of a batch, joined to the pre-tokens of each text and summed; ids are never listed. Nothing
    is shuffled. Null and empty texts have 0 bytes and 0 tokens. Every row gets a result, also repeated ones and those
    with a null doc_id; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = encoder(tokenizer, "counts").counts(batch["text"])
            size = pc.binary_length(batch["text"].fill_null("")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], size, pa.array(tokens, pa.int64()), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a sequence of 1024."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
