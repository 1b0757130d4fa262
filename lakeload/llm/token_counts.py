"""Token counts of whole documents without laying out their ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeload.llm.encoding import count_tokens, load_encoder, text_slices


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over `limit` tokens.

    Pieces are counted once for each distinct pre-token of a batch; those counts
    are joined to the documents' pre-tokens and summed. `tokenizer` is the path
    of a file of the tokenizers library, on every executor. Special strings
    inside a text count as the library takes them by default.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted
    each, other columns are left out, and an empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                tokens = count_tokens(load_encoder(tokenizer), part["text"])
                size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], size, pa.array(tokens, pa.int64()), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
