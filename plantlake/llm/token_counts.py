"""Token counts of whole texts, from piece counts of distinct pre-tokens.

No piece of the model crosses from a letter into a space, so a text's count is
the sum over its space-delimited pre-tokens.  Each task counts the pieces of
every distinct pre-token it meets once and joins these counts to the
pre-token frequencies of its documents; neither ids nor texts are shuffled.
Only texts that hold the model's own mark for a space are counted as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from plantlake.llm.words import from_lists, slices
from plantlake.sources import table_path

#: Stands for a space inside the model's pieces; next to real spaces it would join pre-tokens.
SPACE_MARK = "\u2581"


def _pretoken_counts(texts: pa.Array, pieces) -> np.ndarray:
    """Tokens per text.  ``pieces`` maps a list of strings to their piece counts."""
    w = from_lists(pc.split_pattern(pc.fill_null(texts, ""), " "), keep_empty=True)
    # an empty part is one more space in front of the next part, or a space at the end of the text
    blank = pc.equal(w.vocab, "").to_numpy(zero_copy_only=False)[w.codes] if len(w.codes) else np.empty(0, bool)
    last = np.zeros(len(w.codes), bool)
    last[w.starts[1:] - 1] = True
    at = np.flatnonzero(~blank | last)
    spaces = np.diff(np.concatenate([[-1], at])) - 1
    first = np.isin(at - spaces, w.starts[:-1])
    widest = int(spaces.max(initial=0)) + 1
    keys, which = np.unique(w.codes[at].astype("i8") * widest + spaces, return_inverse=True)
    vocab = w.vocab.take(pa.array(keys // widest)).to_pylist()
    strings = [" " * int(s) + v for s, v in zip(keys % widest, vocab, strict=True)]
    counts = np.asarray(pieces(strings), "i8")[which]
    # nothing but the single space that ends a text is one piece; an empty text has none
    counts[blank[at] & (spaces == 0)] = 1
    counts[blank[at] & (spaces == 0) & first] = 0
    text = np.searchsorted(w.starts, at, side="right") - 1
    total = np.bincount(text, weights=counts, minlength=len(texts)).astype("i8")
    marked = np.flatnonzero(pc.fill_null(pc.match_substring(texts, SPACE_MARK), False).to_numpy(zero_copy_only=False))
    total[marked] = pieces(texts.take(pa.array(marked)).to_pylist())
    return total


def with_token_counts(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Counts are those of the sentencepiece model without begin or end tokens.
    A null text has 0 bytes and 0 tokens.  The model file must be readable at
    the same path on every executor.
    """
    rows = docs.select(*keep, text)
    fields = [f.simpleString().replace(":", " ", 1) for f in docs.select(*keep).schema]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = lambda strings: [len(x) for x in model.encode(strings, num_threads=1)]
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text)
                n_bytes = pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64())
                columns = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, n_bytes, pa.array(_pretoken_counts(texts, pieces))], names=[*keep, "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, ", ".join([*fields, "n_bytes bigint", "n_tokens bigint"]))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of every document and whether they exceed a context of ``limit`` tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(root, "documents"))
    out = with_token_counts(docs, os.path.join(folder, "piece_bpe_32k.model"), ["doc_id"])
    return out.withColumn("over_limit", out.n_tokens > limit)
