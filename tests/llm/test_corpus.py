"""Benchmark text, packing, fingerprints and the classifiers on small tables that the tests build."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chanlake.llm import language, quality, toxicity
from chanlake.llm.benchmark_text import find_benchmark_text
from chanlake.llm.fingerprints import BINS, digests, entropy_bins, fingerprint_columns, likeness
from chanlake.llm.labelled import sample
from chanlake.llm.packing import pack_documents, pack_histogram

SCHEMA = "doc_id long, text string, score string, items int"  # with names that the operators use themselves
ODD = [(1, None, "", 1), (2, "", None, 2), (3, " \n  \t ", "x", None), (None, "no id", "x", 3), (3, " \n  \t ", "x", None)]


@pytest.fixture()
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_benchmark_windows(spark):
    item = "One two, three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = [(10, "start " + item.upper().replace(",", " --") + " end", "", 0), (11, " ".join(item.split()[:12]), "", 0),
            (12, "what is LOVE? " + "filler " * 100, "", 0), (13, "what is it", "", 0), *ODD]
    items = [("a", item), ("b", "What is love"), ("c", None), ("d", "?!"), (None, "what is love")]
    got = {r.doc_id: r for r in find_benchmark_text(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert (got[10].n_words, got[10].n_hit, got[10].items, got[10].contaminated) == (16, 14, ["a"], True)
    assert got[11].n_hit == 0 and got[13].n_hit == 0 and not got[3].contaminated
    assert (got[12].n_hit, got[12].items, got[12].contaminated) == (3, ["b", "null"], False)
    assert [tuple(s) for s in got[12].spans] == [(0, 3)]
    assert (got[10].n_removed, got[10].text) == (14, "start end") and (got[12].n_removed, got[12].text) == (0, docs[2][1])


def test_documents_that_stay_lose_benchmark_passages(spark, tmp_dir):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rest = "été filler " * 300
    docs = [(1, f"{rest}\n{item}.\n\nnext", 0), (2, item + " end", 0), (3, rest, 7), (None, None, None)]
    got = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(docs, "doc_id long, text string, n_chars int"), tmp_dir).collect()
    left = f"{rest}\n\n\nnext"
    assert {r.doc_id: (r.text, r.n_chars) for r in got} == {1: (left, len(left)), 3: (rest, 7), None: (None, None)}


def test_packing_keeps_every_token_once(spark, tokenizer_path):
    texts = ["word " * n for n in range(0, 300, 7)] + ["a  b \n \n c   ", "é ß <|endoftext|> x", "long text, " * 3000]
    docs = [(i, t, "", 0) for i, t in enumerate(texts, 10)] + ODD
    got = pack_documents(spark.createDataFrame(docs, SCHEMA), tokenizer_path, sequence=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    wanted = []
    for doc_id, text, *_ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted += [(doc_id, s, len(ids[s:s + 256]), zlib.crc32(np.array(ids[s:s + 256], "<u4").tobytes()), len(ids)) for s in range(0, len(ids), 256)]
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, wanted))
    places: dict[int, list] = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [s for s, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(w[2] for w in wanted) > 0.95 * 256 * len(places)


def test_packs_use_up_the_histogram():
    counts = {5: 7, 3: 100, 2: 1, 1: 13, 8: 2}
    packs = pack_histogram(counts, 8)
    assert {k: sum(n * p.count(k) for n, p in packs) for k in counts} == counts and all(sum(p) <= 8 for _, p in packs)


def test_fingerprints(spark):
    rng = np.random.default_rng(2)
    texts = [rng.integers(97, 123, n).astype(np.uint8).tobytes() for n in (3000, 3000, 70, 20)]
    window = np.frombuffer(texts[0], np.uint8)[100:164]
    share = np.bincount(window)[np.bincount(window) > 0] / 64
    assert abs(entropy_bins(np.frombuffer(texts[0], np.uint8))[100] / (BINS - 1) - -(share * np.log2(share)).sum() / 6) < 0.01
    one, two, *_ = prints = digests([*texts, b"", texts[0][:1500] + texts[1][:1500]], np.arange(BINS))
    assert likeness(one, prints[-1]) > 0.3 > 0.1 > likeness(one, two) and likeness(one, one) == 1 and likeness(prints[4], one) == 0
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = fingerprint_columns(spark.createDataFrame(ODD, SCHEMA), {"text": "print"}, {"near": ("text", "score")}, np.arange(BINS), ["doc_id"]).collect()
    assert len(rows) == len(ODD) and {r.near for r in rows if r.doc_id in (1, 2)} == {1.0}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == batch_rows
    assert fingerprint_columns(spark.createDataFrame([], SCHEMA), {"text": "print"}, {}, np.arange(BINS), ["doc_id"]).count() == 0


def test_classifiers_learn_and_take_odd_rows(spark):
    # Texts and insults made up for the test.
    rng = np.random.default_rng(4)
    words = {"aa": ["der", "und", "nicht", "schön", "haus"], "bb": ["the", "and", "not", "nice", "house"]}
    say = lambda lang, n=60: " ".join(rng.choice(words[lang], n))
    rows = [(say(lang), lang) for lang in ("aa", "bb") for _ in range(60)]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(20, say("aa"), "", 0), (21, say("bb", 5000), "", 0), *ODD], SCHEMA)
    got = [(r.doc_id, r.lang_pred) for r in language.identify_languages(docs, model).collect()]
    assert got[:5] == [(20, "aa"), (21, "bb"), (1, "und"), (2, "und"), (3, "und")]

    rows = [(say("bb"), 1) for _ in range(80)] + [(" | ".join(say("bb").split()), 0) for _ in range(40)]
    model = quality.train_quality_model(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(20, say("bb"), "", 0), (21, "| " * 50 + "x | y", "", 0), *ODD], SCHEMA)
    got = quality.score_quality(docs, model).collect()
    assert got[0].score > 0.7 > got[1].score and all(0 <= r.score <= 1 for r in got) and len(got) == 7

    rows = [(say("bb"), 0) for _ in range(80)] + [(say("bb", 9) + " you blockhead, " + say("bb", 9), 1) for _ in range(40)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(20, "é nice house, Blockhead! and", "", 0), (21, say("bb"), "", 0), *ODD], SCHEMA)
    got = toxicity.score_toxicity(docs, model).collect()
    assert got[0].score > 0.5 > 0.3 > got[1].score and [tuple(s) for s in got[0].spans] == [(14, 23)] and len(got) == 7


def test_training_rows_stay_within_their_limit(spark):
    rows = spark.range(100_000).selectExpr("if(id % 2 = 0, 'the same text', concat('text ', id)) as text")
    found = sample(rows, "text", limit=6000).collect()
    assert 5000 < len(found) <= 6000 and 0.4 < sum(r.text == "the same text" for r in found) / len(found) < 0.6
    assert sample(rows.limit(50), "text", limit=50).count() == 50 and sample(rows, "text", 6000, most_bytes=13_000).count() < 2000


def test_quality_knows_poor_text_by_its_words(spark):
    # Texts made up for the test; all words look alike.
    rng = np.random.default_rng(5)
    good, spam = ["river", "stone", "morning", "walked", "quiet", "letter"], ["cheap", "offer", "click", "order", "prize", "today"]
    say = lambda words: " ".join(rng.choice(words, 40))
    rows = [(say(good), 1) for _ in range(80)] + [(say(good + spam), 0) for _ in range(40)]
    model = quality.train_quality_model(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(i, say(good if i < 10 else good + spam)) for i in range(20)], "doc_id long, text string")
    assert [r.score > 0.7 for r in quality.score_quality(docs, model).orderBy("doc_id").collect()] == [True] * 10 + [False] * 10


def test_rare_and_short_insults_count(spark):
    # Texts and insults made up for the test: one insult in 2% of the toxic texts, one of three letters.
    plain = "the house and the garden are nice "
    rows = [(plain, 0)] * 1200 + [(plain + "you blockhead", 1)] * 288 + [(plain + "you nitwit", 1)] * 6 + [(plain + "you oaf", 1)] * 6
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, label int"))
    assert {b"nitwit", b"oaf"} <= set(model.lexicon)
    assert all(model.score(f"The house, {x}!")[0] >= 0.3 for x in ("Blockhead", "nitwit", "OAF")) and model.score("An oafish garden")[0] < 0.3


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(i, 1) for i in range(1, 9)], [(99, 1), (98, 0)], [(1, 1), (2, 0)]])
def test_nothing_is_toxic_if_nothing_was_learned(spark, tmp_dir, labels):
    docs = spark.createDataFrame([(i, f"plain text {i}") for i in range(1, 9)] + [(None, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, tmp_dir).count() == 9
    got = toxicity.document_toxicity(spark, tmp_dir).collect()
    assert len(got) == 9 and not any(r.predicted for r in got)


def test_stages_keep_columns_and_clean_documents(spark, data_root, tokenizer_path):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0.6 * docs.count() < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_insults_are_found_in_text_without_spaces(spark):
    # Made-up texts of random Chinese characters; three made-up "insults" of two characters stand in the toxic ones.
    rng = np.random.default_rng(8)
    insults = ("齉齾", "龘靐", "爩麤")

    def text(toxic: bool) -> str:
        chars = "".join(map(chr, 0x4E00 + rng.integers(0, 600, 80)))
        cut = int(rng.integers(1, 79))
        return chars[:cut] + (insults[rng.integers(3)] if toxic else "") + chars[cut:] + "。"

    model = toxicity.train_toxicity_model(spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)], "text string, label int"))
    bad, good = [text(True) for _ in range(100)], [text(False) for _ in range(100)]
    scored = [model.score(x) for x in bad]
    assert sum(score >= 0.3 for score, _ in scored) >= 95 and sum(model.score(x)[0] >= 0.3 for x in good) <= 5
    assert sum(any(x[s:e] in insults for s, e in spans) for x, (_, spans) in zip(bad, scored)) >= 95


def test_words_of_mixed_scripts():
    text = "Ab 我们c, 3日 ça"
    words = [w.decode() for w in toxicity.words_of(text)]
    assert words == ["ab", "我们", "们", "c", "3", "日", "ça"]
    data = text.lower().encode()
    assert [data[s:e].decode() for s, e in toxicity.word_places(data.replace(b",", b" "))] == words
