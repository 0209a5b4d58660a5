"""Training-data operators on small made-up tables, against plain Python."""

import collections
import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantlake.llm import backoff, decontaminate, jaccard, licences, mixing, quality, sharding, token_counts, token_files, toxicity
from plantlake.llm.order import with_running_totals

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, score double, shard int, n_words string"


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefg"), 5)) for _ in range(n))


BASE = sentence(1, 60)
TEXTS = [
    BASE,
    BASE.upper(),
    BASE.replace(" ", "\n", 3) + " tail",
    sentence(2, 50) + " " + BASE,
    "",
    None,
    "one two",
    "One  two",
    " \t\n",
    sentence(3, 3000),
    "same line here\nsame line here\n" * 9,
    "Licensed under the Apache License, Version 2.0.\nother words",
    "é  ü ß #*$ 漢字 a ",
    "control \x01 characters in\x01side <|endoftext|> words",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls in every column, empty and long texts, repeats, and column names that operators add."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"s{i % 2}", None, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (1, 0, 1), (2, None, None)], "doc_id bigint, quality int, toxic int")


def test_similar_documents(docs, empty):
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in TEXTS]
    root = list(range(len(sets)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_documents(empty).count() == 0
    assert sorted(r.doc_id for r in jaccard.distinct_documents(docs.union(docs)).collect()) == sorted(set(root))


def test_near_copies_of_one_text_form_one_group(spark):
    words = sentence(5, 80).split()
    rows = [(i, " ".join(w if k != i % 80 else f"new{i}" for k, w in enumerate(words))) for i in range(700)]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert got.select("component_id").distinct().count() == 1


def test_quality_counts_and_certified_rules(spark, docs, empty, labels):
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    assert len(got) == len(TEXTS) and got[10].n_dup_lines == 17 and got[10].base_failed and not got[5].kept
    assert quality.quality_verdicts(empty, labels.limit(0)).count() == 0
    # made up: 3000 good texts without symbols, 300 bad ones full of them
    plain = " ".join(f"w{i}" for i in range(20))
    rows = [(i, plain + f" t{i}" if i < 3000 else " ".join(f"#{k}*" for k in range(20)), "en") for i in range(3300)]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    good = many.selectExpr("doc_id", "int(doc_id < 3000) as quality")
    kept = quality.quality_verdicts(many, good).filter("kept").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(3000))


def test_quality_rules_apply_with_few_labels(spark):
    # made up: 4 languages with 400 good texts and 40 full of symbols each, and one without labels
    plain, noise = " ".join(f"w{i}" for i in range(20)), " ".join(f"#{k}*" for k in range(20))
    rows = [(i, noise if i % 11 == 0 else f"{plain} t{i}", f"l{i // 440}") for i in range(1800)]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = many.filter("doc_id < 1760").selectExpr("doc_id", "int(doc_id % 11 > 0) as quality")
    kept = quality.quality_verdicts(many, known).filter("kept").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [i for i in range(1800) if i % 11]


def test_a_failed_test_is_not_overruled_by_pooled_labels(spark):
    # made up: 3,223 good French texts, 29 of them full of symbols (too many to exclude a rate over 1%), and many English ones
    plain, noise = " ".join(f"w{i}" for i in range(20)), " ".join(f"#{k}*" for k in range(20))
    french = [(i, noise if i < 29 else f"{plain} t{i}", "fr") for i in range(3223)]
    english = [(i, noise if i % 11 == 0 else f"{plain} t{i}", "en") for i in range(10_000, 20_000)]
    few = [(i, noise if i % 4 == 0 else f"{plain} t{i}", "de") for i in range(30_000, 30_100)]
    many = spark.createDataFrame(french + english + few, "doc_id bigint, text string, lang string")
    known = many.selectExpr("doc_id", "int(lang = 'fr' or text not like '#%') as quality")
    got = {(r.lang, r.noisy): (r.kept, r.pooled) for r in quality.quality_verdicts(many, known).groupBy("lang", (F.col("n_symbols") > 0).alias("noisy")).agg(F.every("kept").alias("kept"), F.every("pooled_cutoffs").alias("pooled")).collect()}
    assert got == {("fr", True): (True, False), ("fr", False): (True, False), ("en", True): (False, False), ("en", False): (True, False), ("de", True): (False, True), ("de", False): (True, True)}


def test_quality_counts_match_plain_python(docs, labels):
    for r in quality.quality_verdicts(docs, labels).collect():
        text = TEXTS[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_binomial_tail(spark):
    from math import comb

    got = spark.range(6).select(quality.binomial_tail(F.col("id").cast("int"), F.lit(40), 0.1)).collect()
    want = [sum(comb(40, i) * 0.1**i * 0.9 ** (40 - i) for i in range(k + 1)) for k in range(6)]
    assert np.allclose([r[0] for r in got], want)


def test_toxicity_finds_the_sentence(spark, docs, empty, labels):
    # made up: "grunk" stands for an insult
    rows = [(i, f"{sentence(i, 9)}. {'you grunk ' if i % 2 else ''}{sentence(i + 999, 5)}. {sentence(i + 5000, 9)}.") for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = made.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    got = toxicity.toxicity_scores(made, known, F.col("doc_id") < 300).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got)
    assert all("grunk" in r.sentence for r in got if r.doc_id % 2)
    assert toxicity.toxicity_scores(docs, labels.limit(0), F.lit(True)).filter("score between 0 and 0.5").count() == len(TEXTS)
    assert toxicity.toxicity_scores(empty, labels, F.lit(True)).count() == 0


def test_long_clean_text_is_not_toxic(spark):
    # made up: "grunk" stands for an insult
    rows = [(i, f"{sentence(i, 9)}. {'you grunk ' if i % 2 else ''}{sentence(i + 999, 5)}.") for i in range(300)]
    made = spark.createDataFrame([*rows, (1000, "plain words here. " * 20_000), (1001, "plain words here. " * 20_000 + "you grunk.")], "doc_id bigint, text string")
    known = made.filter("doc_id < 300").selectExpr("doc_id", "int(doc_id % 2) as toxic")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(made, known, F.lit(True)).filter("doc_id >= 1000").collect()}
    assert got[1000] < 0.01 and got[1001] >= 0.5


def test_mix_meets_targets(spark, docs, empty):
    assert mixing.shared_targets([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])
    rows = [(i, None if i % 3 == 2 else f"s{i % 3}", 50 + i % 7) for i in range(600)]
    got = mixing.taken_words(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).toPandas()
    assert (got.taken <= 2 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert np.allclose(by.taken, by.target, rtol=0.05)
    assert mixing.mixed_documents(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    import tokenizers

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = tokenizers.Tokenizer.from_file(file)
    token_files.write_token_files(docs, str(tmp_path / "t"), file, 2)
    at = 0
    for r in token_files.read_token_digests(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = model.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        at += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "e"), file, 2)
    assert token_files.read_token_digests(spark, str(tmp_path / "e")).count() == 0


def test_words_of_earlier_slices_keep_their_ids(monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    alone = lambda words: [token_files._encoder(file).tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 5)
    encoder = token_files.WordEncoder(token_files._encoder(file).tokenizer)
    for words in (["pump", "valve"], [], ["motor", "pump", "a\x01b", "überdruck"], ["valve", "überdruck", "x"], ["x", "pump"]):
        ids, sizes = encoder.encode(pa.array(words, pa.string()))
        assert [list(part) for part in np.split(ids, np.cumsum(sizes))[:-1]] == alone(words)


def test_punctuation_after_letters_makes_no_new_words():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = token_files._encoder(file).tokenizer
    encoder = token_files.WordEncoder(tokenizer)
    # odd words made up for the test
    words = ["pump", "pump,", "pump...", "valve,", "it's,", "a\u0301,", "stra\u00dfe!", "x<|endoftext|>", "endoftext|>", "\u212b?", "7,", "a\x01,", "b\x01", "?!"]
    ids, sizes = encoder.encode(pa.array(words))
    assert [list(part) for part in np.split(ids, np.cumsum(sizes))[:-1]] == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert {"pump", "valve", ",", "..."} <= set(encoder.words.to_pylist())
    assert not {"pump,", "pump...", "valve,"} & set(encoder.words.to_pylist())


def test_token_ranges_decode_alone():
    ids = np.random.default_rng(3).integers(0, 6, 5000).astype("u4")
    grammar, symbols, one = token_files.Grammar(), ids, np.zeros(5000, "i1")
    for _ in range(5):
        symbols, one = grammar.shorten(symbols, one, None)
    assert len(symbols) < 4000 and (grammar.expand(symbols) == ids).all()
    for a, b in ((0, 5000), (17, 18), (1234, 3210), (4999, 5000)):
        assert (token_files.token_range(symbols, grammar, a, b) == ids[a:b]).all()


def test_repeated_passages_fold_into_few_symbols():
    # a made-up passage of 400 different tokens, repeated 50 times
    ids = np.tile(np.random.default_rng(5).permutation(400), 50).astype("u4")
    grammar, one = token_files.Grammar(), np.zeros(len(ids), "i1")
    symbols, _ = grammar.fold(ids, one, None)
    assert len(symbols) < 2 * token_files.LEAST_COUNT and (grammar.expand(symbols) == ids).all()


def test_token_files_hold_whole_passages_as_symbols(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    passage = " ".join(f"pump{k} valve{k * 7}" for k in range(150))  # made up for the test
    rows = spark.createDataFrame([(k, passage) for k in range(64)], "doc_id bigint, text string").coalesce(1)
    token_files.write_token_files(rows.withColumn("doc_id", F.lit(1)), str(tmp_path / "p"), file, 2)
    blocks = spark.read.parquet(str(tmp_path / "p")).collect()
    assert sum(len(b.symbols) // 4 for b in blocks) <= 64 * 8


def test_licences(docs, empty):
    assert [(r.doc_id, r.licence) for r in licences.licence_notices(docs).collect()] == [(11, "Apache-2.0")]
    assert licences.licence_notices(empty).count() == 0


def test_reordered_benchmark_passage_is_found(spark, docs, empty):
    item = sentence(7, 30).split()
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short")], "item_id bigint, text string")
    text = f"{sentence(8, 40)} {' '.join(item[15:])} {sentence(9, 5)} {' '.join(item[:15]).upper()}"
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(99, text)], "doc_id bigint, text string"))
    assert [(r.doc_id, r.item_id, r.covered_words) for r in decontaminate.contaminated(rows, items).collect()] == [(99, 1, 30)]
    assert decontaminate.clean_documents(docs, items).count() == len(TEXTS)
    assert decontaminate.contaminated(empty, items.limit(0)).count() == 0


def test_token_counts(docs, empty):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.with_token_counts(docs, file, ["doc_id"]).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert token_counts.with_token_counts(empty, file, ["doc_id"]).count() == 0


def test_token_counts_of_random_texts():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = np.random.default_rng(6)
    parts = ["\u2581", " ", " ", "  ", "a", "word", "é", "\n", "\t", "漢", "<s>", "</s>", "\x00", "#", "7", "\u00a0", "ﬁ"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 9))) for _ in range(60_000)]
    got = token_counts._pretoken_counts(pa.array(texts), lambda strings: [len(x) for x in model.encode(strings, num_threads=1)])
    assert got.tolist() == [len(x) for x in model.encode(texts, num_threads=1)]


def test_shards(spark, docs, empty):
    rows = spark.createDataFrame([(i, sentence(i // 2, 20 + i % 9)) for i in range(2000)], "doc_id bigint, text string")
    got = sharding.sharded_documents(rows, 8).toPandas()
    sizes = got.groupby("shard").text.apply(lambda t: sum(map(len, t)))
    assert len(got) == 2000 and len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert sharding.sharded_documents(docs.union(docs), 4).count() == 2 * len(TEXTS)
    assert sharding.sharded_documents(empty, 4).count() == 0


def test_language_scores(docs, empty):
    from math import log

    texts = [WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) for t in TEXTS]
    one = collections.Counter(w for t in texts for w in t)
    two = collections.Counter(p for t in texts for p in zip(t, t[1:]))
    three = collections.Counter(p for t in texts for p in zip(t, t[1:], t[2:]))
    for r in backoff.language_scores(docs).collect():
        t = texts[r.doc_id]
        own1, own2, own3, total = collections.Counter(t), collections.Counter(zip(t, t[1:])), collections.Counter(zip(t, t[1:], t[2:])), 0.0
        for i, w in enumerate(t):
            p = log(max(one[w] - own1[w], 1) / (sum(one.values()) - len(t)))
            if i:
                n = two[t[i - 1], w] - own2[t[i - 1], w]
                p = log(n / max(1, one[t[i - 1]] - own1[t[i - 1]])) if n > 0 else log(0.4) + p
            if i > 1:
                n = three[t[i - 2], t[i - 1], w] - own3[t[i - 2], t[i - 1], w]
                p = log(n / (two[t[i - 2], t[i - 1]] - own2[t[i - 2], t[i - 1]])) if n > 0 else log(0.4) + p
            total += p
        assert r.n_words == len(t) and r.log_score == pytest.approx(total)
    assert backoff.language_scores(empty).count() == 0


def test_salad_of_common_pairs_scores_below_fluent_text(spark):
    rows = [*enumerate(["a b c", "x b d"] * 20), (100, "a b c"), (101, "a b d")]
    got = {r.doc_id: r.log_score for r in backoff.language_scores(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[100] > got[101] + 1


def test_running_totals(spark):
    rows = spark.createDataFrame([(i, i % 2, i) for i in range(100)], "i int, k int, n long")
    got = {r.i: r.before for r in with_running_totals(rows, ["i"], {"before": "n"}, ["k"]).collect()}
    assert got == {i: sum(range(i % 2, i, 2)) for i in range(100)}
