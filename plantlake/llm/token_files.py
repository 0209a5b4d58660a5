"""Token ids of documents in compressed, randomly readable blocks.

Documents are encoded in order of their ids and stored as a table of blocks.
Each block is compressed with a grammar (Re-Pair): the most frequent pairs of
neighbouring ids are replaced by new symbols, round after round, until no pair
is frequent.  The rules
and the length that every symbol expands to are stored, so a reader finds any
token range without decoding what lies before it.  Pairs inside words are
counted once per distinct word, weighted by the word's frequency.
"""

from __future__ import annotations

import functools
import os
import string
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.llm.words import slices, split_words
from plantlake.sinks import table_location
from plantlake.sources import table_path

FIRST_RULE = 1 << 20  # symbols below are token ids
RULES_PER_ROUND = 4096
LEAST_COUNT = 16
SLICE = 10 << 20
MARK = "\x01"
LINE_WORDS = 200
KNOWN_WORDS = 1 << 20
BLOCK = "part int, block int, doc_ids binary, doc_tokens binary, n_tokens bigint, symbols binary, left binary, right binary, lengths binary"


def _maybe_frequent(keys: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
    """Whether each pair may be frequent: it shares a hash with enough others."""
    slot = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - len(keys).bit_length())).view("i8")
    return (np.bincount(slot, weights=weight) >= LEAST_COUNT)[slot]


def _numbered(keys: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``keys`` that hold one of the sorted ``pairs``, and the number of that pair."""
    short = lambda x: (x * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).view("i8")
    listed = np.zeros(1 << 16, bool)
    listed[short(pairs)] = True
    found = np.flatnonzero(listed[short(keys)])
    number = np.minimum(np.searchsorted(pairs, keys[found]), len(pairs) - 1)
    same = pairs[number] == keys[found]
    return found[same], number[same]


def _frequent_pairs(keys: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
    """The most frequent pairs (as left << 32 | right) of which no two can overlap: no symbol is the left of one and the right of another."""
    if weight is None:
        pairs, counts = np.unique(keys, return_counts=True)
    else:
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, "i8")
        pairs = keys[first]
        counts = np.add.reduceat(weight[order], first) if len(first) else first
    top = np.flatnonzero(counts >= LEAST_COUNT)
    top = top[np.argsort(-counts[top], kind="stable")][:RULES_PER_ROUND]
    lefts, rights, chosen = set(), set(), []
    for pair in pairs[top].tolist():
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if a not in rights and b not in lefts:
            lefts.add(a)
            rights.add(b)
            chosen.append(pair)
    return np.sort(np.array(chosen, "u8"))


class Grammar:
    """Rules of one block and the number of tokens that each of their symbols stands for."""

    def __init__(self, left=(), right=(), lengths=()):
        self.left, self.right, self.lengths = np.array(left, "u4"), np.array(right, "u4"), np.array(lengths, "u4")

    def length_of(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), "i8")
        rule = symbols >= FIRST_RULE
        out[rule] = self.lengths[symbols[rule] - FIRST_RULE]
        return out

    def _add(self, pairs: np.ndarray) -> int:
        """Add a rule for each pair; returns the symbol of the first."""
        first = FIRST_RULE + len(self.left)
        left, right = (pairs >> np.uint64(32)).astype("u4"), (pairs & np.uint64(0xFFFFFFFF)).astype("u4")
        lengths = self.length_of(left) + self.length_of(right)
        self.left, self.right, self.lengths = np.concatenate([self.left, left]), np.concatenate([self.right, right]), np.concatenate([self.lengths, lengths.astype("u4")])
        return first

    def shorten(self, seq: np.ndarray, group: np.ndarray, weight: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """One round: add rules for frequent pairs within a group and use them."""
        return self.fold(seq, group, weight, rounds=1)

    def fold(self, seq: np.ndarray, group: np.ndarray, weight: np.ndarray | None, rounds: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Round after round (or ``rounds`` of them) until no pair is frequent.

        Symbols stay in place and know their neighbours, so a round takes time
        for the pairs that may be frequent only, not for the whole sequence.
        """
        n = len(seq)
        seq, keep = seq.copy(), np.ones(n, bool)
        at = np.flatnonzero(group[:-1] == group[1:])  # places of pairs that may be frequent
        after, before = np.full(n + 1, n), np.full(n + 1, n)  # n: no neighbour in the group
        after[at], before[at + 1] = at + 1, at
        while len(at) and rounds != 0:
            rounds = rounds and rounds - 1
            keys = seq[at].astype("u8") << np.uint64(32) | seq[after[at]]
            maybe = np.flatnonzero(_maybe_frequent(keys, None if weight is None else weight[group[at]]))
            at, keys = at[maybe], keys[maybe]
            pairs = _frequent_pairs(keys, None if weight is None else weight[group[at]])
            if not len(pairs):
                break
            found, rule = _numbered(keys, pairs)
            # only a symbol's pair with itself can follow on the same pair; every other one of such a run is used
            hit = at[found]
            run = np.flatnonzero(np.concatenate([[True], after[hit[:-1]] != hit[1:]]))
            used = (np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0
            hit = hit[used]
            gone = after[hit]
            seq[hit] = self._add(pairs) + rule[used]
            keep[gone] = False
            after[hit] = after[gone]
            before[after[gone]] = hit
            # a pair without a new symbol never becomes more frequent, so the others need no further look
            live = np.zeros(n + 1, bool)
            live[at] = live[before[hit]] = True
            live[gone] = False
            at = np.flatnonzero(live[:n])
            at = at[after[at] < n]
        return seq[keep], group[keep]

    def expand(self, seq: np.ndarray) -> np.ndarray:
        """The tokens that ``seq`` stands for; each rule in it is worked out once."""
        is_rule = seq >= FIRST_RULE
        used, number = np.unique(seq[is_rule], return_inverse=True)
        sizes, n, tokens = self.length_of(used), self.length_of(seq), used
        while (rule := tokens >= FIRST_RULE).any():
            out = np.repeat(tokens, 1 + rule)
            at = np.cumsum(1 + rule) - (1 + rule)
            inner = tokens[rule] - FIRST_RULE
            out[at[rule]], out[at[rule] + 1] = self.left[inner], self.right[inner]
            tokens = out
        out = np.repeat(seq, n)
        out[np.repeat(is_rule, n)] = _spread(number, tokens, np.cumsum(sizes) - sizes, sizes)
        return out


def token_range(symbols: np.ndarray, grammar: Grammar, start: int, end: int) -> np.ndarray:
    """Tokens ``start`` to ``end`` of a block, expanding only the symbols that reach into the range."""
    ends = np.cumsum(grammar.length_of(symbols))
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="left") + 1
    before = int(ends[a - 1]) if a else 0
    return grammar.expand(symbols[a:b])[start - before : end - before]


def _spread(codes: np.ndarray, items: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Items of each code one after another."""
    n = sizes[codes]
    return items[np.repeat(starts[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def _word_ids(words: pa.Array, tokenizer, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and their number for each word.

    Many short calls are slow, so words are encoded in lines, with a mark
    between them that is a token of its own; lines with words that hold the
    mark themselves are encoded word by word.  Words of letters come with the
    ids that are ``ends`` of pieces.  Each has one end at least, so a line with
    as many ends as words has one for each and needs no marks.
    """
    (mark,) = tokenizer.encode(MARK, add_special_tokens=False).ids
    starts = np.append(np.arange(0, len(words), LINE_WORDS), len(words))
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words), f" {MARK} " if ends is None else " ").to_pylist()
    all_ids, all_sizes = [np.empty(0, "u4")], [np.empty(0, "i8")]
    for start, n, line, e in zip(starts[:-1], np.diff(starts), lines, tokenizer.encode_batch_fast(lines, add_special_tokens=False), strict=True):
        ids = np.array(e.ids, "u4")
        if ends is not None:
            last = np.flatnonzero(ends[ids])
            sizes = np.diff(last, prepend=-1)
            if len(last) != n:
                ids, sizes = _word_ids(words.slice(start, n), tokenizer)
        elif line.count(MARK) == n - 1:
            is_mark = ids == mark
            sizes = np.diff(np.concatenate([[-1], np.flatnonzero(is_mark), [len(ids)]])) - 1
            ids = ids[~is_mark]
        else:
            apart = [x.ids for x in tokenizer.encode_batch_fast(words.slice(start, n).to_pylist(), add_special_tokens=False)]
            sizes = np.array([len(x) for x in apart], "i8")
            ids = np.array([i for x in apart for i in x], "u4")
        all_ids.append(ids)
        all_sizes.append(sizes)
    return np.concatenate(all_ids), np.concatenate(all_sizes)


def _without_punctuation(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words made of letters apart from the ASCII punctuation after them: all parts in a row, and the word of each."""
    stems = pc.ascii_rtrim(words, characters=string.punctuation)
    ends = np.frombuffer(words.buffers()[1], "i4")[words.offset :][: len(words) + 1]
    cuts = ends[:-1] + pc.binary_length(stems).to_numpy(zero_copy_only=False)
    # the last letter is one of A-Z, a-z: one that only newer versions of Unicode know may be none to the tokenizer
    last = np.frombuffer(words.buffers()[2], "u1")[cuts - 1] | 32
    lettered = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False) & (last >= ord("a")) & (last <= ord("z"))
    offsets = np.append(np.stack([ends[:-1], np.where(lettered, cuts, ends[1:])], axis=1).ravel(), ends[-1]).astype("i4")
    parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(offsets), words.buffers()[2])
    full = np.diff(offsets) > 0
    return parts.filter(pa.array(full)), np.flatnonzero(full) // 2


class WordEncoder:
    """Ids of words; those of earlier slices are looked up instead of encoded again.

    Where the tokenizer parts letters from the punctuation after them, so does
    the encoder: there are fewer different words then.  Above ``KNOWN_WORDS``
    words it starts anew with those of the last slice.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.words, self.ids, self.sizes = pa.array([], pa.string()), np.empty(0, "u4"), np.empty(0, "i8")
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
        self.parts_punctuation = all(len(pieces(f"a{c}")) == 2 for c in string.punctuation)
        suffix, self.ends = getattr(tokenizer.model, "end_of_word_suffix", None), None
        if suffix:
            vocab = tokenizer.get_vocab()
            self.ends = np.zeros(max(vocab.values()) + 1, bool)
            self.ends[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def encode(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the distinct words ``vocab`` in a row, and their number for each word."""
        vocab = vocab.cast(pa.string())
        if not self.parts_punctuation or not len(vocab):
            return self._look_up(vocab)
        parts, word = _without_punctuation(vocab)
        coded = parts.dictionary_encode()
        ids, sizes = self._look_up(coded.dictionary)
        codes = coded.indices.to_numpy()
        return _spread(codes, ids, np.cumsum(sizes) - sizes, sizes), np.bincount(word, weights=sizes[codes], minlength=len(vocab)).astype("i8")

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        position = np.full(len(words), -1)
        known = pc.fill_null(pc.index_in(self.words, value_set=words), -1).to_numpy(zero_copy_only=False)
        position[known[known >= 0]] = np.flatnonzero(known >= 0)
        lettered = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False) & (self.ends is not None)
        for some, ends in ((lettered, self.ends), (~lettered, None)):
            new = np.flatnonzero((position < 0) & some)
            position[new] = len(self.words) + np.arange(len(new))
            ids, sizes = _word_ids(words.take(pa.array(new)), self.tokenizer, ends)
            self.words = pa.concat_arrays([self.words, words.take(pa.array(new))])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        found = _spread(position, self.ids, np.cumsum(self.sizes) - self.sizes, self.sizes), self.sizes[position]
        if len(self.words) > KNOWN_WORDS:
            self.words, (self.ids, self.sizes) = words, found
        return found


@functools.cache
def _encoder(file: str) -> WordEncoder:
    """The encoder for the tokenizer in ``file``, kept by each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    return WordEncoder(tokenizers.Tokenizer.from_file(file))


def _encoded(file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        block = 0
        for batch in batches:
            for piece in slices(batch, limit=SLICE):
                w = split_words(piece.column("text"))
                ids, sizes = encoder.encode(w.vocab)
                # the end of a document is one more word, after its last
                codes = np.insert(w.codes.astype("i8"), w.starts[1:], len(sizes))
                doc = np.repeat(np.arange(piece.num_rows), np.diff(w.starts) + 1)
                ids, sizes = np.append(ids, end_id).astype("u4"), np.append(sizes, 1)
                n_tokens = np.bincount(doc, weights=sizes[codes], minlength=piece.num_rows).astype("i8")
                grammar, word = Grammar(), np.repeat(np.arange(len(sizes)), sizes)
                often = np.bincount(codes, minlength=len(sizes))
                ids, word = grammar.fold(ids, word, often)
                sizes = np.bincount(word, minlength=len(sizes))
                symbols = _spread(codes, ids, np.cumsum(sizes) - sizes, sizes)
                symbols, _ = grammar.fold(symbols, np.zeros(len(symbols), "i1"), None)
                doc_ids = piece.column("doc_id").to_numpy(zero_copy_only=False).astype("i8")
                row = [TaskContext.get().partitionId(), block, doc_ids.tobytes(), n_tokens.tobytes(), int(n_tokens.sum()), symbols.tobytes(), grammar.left.tobytes(), grammar.right.tobytes(), grammar.lengths.tobytes()]
                types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=[c.split()[0] for c in BLOCK.split(", ")])
                block += 1

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write the blocks to ``path``, in ascending order of ``doc_id``.

    Words are encoded apart, which gives the ids of the whole text for
    tokenizers that drop white space.  A null text is empty: it has the end id
    only.  Rows with a null id cannot be addressed and are refused.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.raise_error(F.lit("doc_id is null")).cast("bigint")).alias("doc_id"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encoded(tokenizer_file, end_id), BLOCK).write.option("compression", "zstd").parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            grammar = Grammar(*(np.frombuffer(r[c], "u4") for c in ("left", "right", "lengths")))
            ids = grammar.expand(np.frombuffer(r["symbols"], "u4")).astype("<u4")
            n = np.frombuffer(r["doc_tokens"], "i8")
            ends = np.cumsum(n)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - n, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(r["doc_ids"], "i8")), pa.array(r["before"] + ends - n), pa.array(n), pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the decoded blocks at ``path``."""
    blocks = spark.read.parquet(path)
    order = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)  # one narrow row per block of megabytes
    offsets = blocks.select(F.col("part").alias("_p"), F.col("block").alias("_b"), F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    placed = blocks.join(offsets, (F.col("part") == F.col("_p")) & (F.col("block") == F.col("_b")))
    return placed.select("before", "doc_ids", "doc_tokens", "symbols", "left", "right", "lengths").mapInArrow(_decoded, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of all documents to a new folder and describe every document from them."""
    path = table_location(spark, "token_files", uuid.uuid4().hex)
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    write_token_files(spark.read.parquet(table_path(root, "documents")), path, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return read_token_digests(spark, path)
