"""Token counts of texts under a byte-level BPE tokenizer file of the tokenizers library.

Texts are cut at spaces between visible characters, where no token can cross. The library
encodes the chunks that are new in a batch and only their lengths are kept, so a common word
is encoded once a worker and a very long text never as a whole. Batches hold a bounded
number of bytes, not of rows.

Null text is counted as empty text. Strings of special tokens inside a text count as the
library counts them by default. Columns other than those named are never read.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.llm.text import CHUNKS, extended, per_slice, texts

# Chunks whose lengths a Python worker remembers, and the longest of them in characters.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 40


class TokenCounter:
    """A tokenizer and the lengths it has given; sent to the workers as its file's content."""

    def __init__(self, content: str):
        # Spark runs one worker for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.content = content
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def __reduce__(self):
        return TokenCounter, (self.content,)

    def count(self, texts: list[str]) -> list[int]:
        chunks = [CHUNKS(t) for t in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set().union(*chunks).difference(known))
        known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        counts = [sum(map(known.__getitem__, own)) for own in chunks]
        for c in new:
            if len(c) > LONGEST_REMEMBERED:
                del known[c]
        return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """Columns ``keep`` of every row, then ``n_bytes`` (UTF-8) and ``n_tokens``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(TokenCounter(file.read()))

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        content = texts(batch, "_text")
        counts = model.value.count([t.decode() for t in content])
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(list(map(len, content)), pa.int64()), pa.array(counts, pa.int64())],
            [*batch.schema.names[:-1], "n_bytes", "n_tokens"])

    schema = extended(docs.select(*keep).schema, "n_bytes long, n_tokens long")
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(per_slice(convert, "_text"), schema)
