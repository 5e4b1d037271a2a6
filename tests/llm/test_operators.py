"""The training-text operators on small made-up rows, against brute-force statements of what they return."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from tallybook.llm import bpe, chat, exact_dedup, language, masked_lm, mixing, quality_model, quality_rules, simhash, substring_dedup
from tallybook.llm.text import BATCH_BYTES, map_batches

PASSAGE = "one passage of well over fifty bytes that several documents hold in full"
#: Made up for the tests: null, empty, blank and repeated texts, copies, near copies and shared passages.
TEXTS = [None, "", " \t ", "a", "a  b\tc", "a b c", "A b c", PASSAGE, f"x {PASSAGE} y", f"{PASSAGE}! Žluťoučký kůň", "é" * 60, "é" * 61,
         "word " * 300, "\n".join(["same line here"] * 9), "a b c", f"{PASSAGE[:49]}", " ".join(f"w{i}" for i in range(400)),
         " ".join(f"w{i}" for i in range(399)) + " end", "</turn> ### x \\ <b>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["s1", "s2", None][i % 3], "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, norm string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, empty):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    found = by_id(exact_dedup.exact_duplicates(docs))
    for i, t in enumerate(normal):
        same = [j for j, u in enumerate(normal) if u == t]
        assert tuple(found[i])[1:] == (same[0], len(same), i == same[0], hashlib.sha256(t.encode()).hexdigest())
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_repeated_rows_leave_one(docs):
    doubled = docs.union(docs)
    assert exact_dedup.drop_exact_duplicates(doubled).count() == exact_dedup.drop_exact_duplicates(docs).count()
    assert sum(r["kept"] for r in exact_dedup.exact_duplicates(doubled).collect()) == exact_dedup.drop_exact_duplicates(docs).count()


def test_copies_that_span_partitions(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_dedup.exact_duplicates(rows).where("group_size > 1").agg(
            F.min("group_size"), F.max("keep_id"), F.sum(F.col("kept").cast("int")), F.count("*")).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tuple(found) == (3500, 0, 1, 3500)


@pytest.mark.parametrize("chunk_bytes", [300, 1 << 20])
def test_repeated_passages(docs, empty, chunk_bytes):
    seen, found = {}, by_id(substring_dedup.remove_repeated_passages(docs, chunk_bytes=chunk_bytes, bucket_bytes=500))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"], bytes(found[i]["kept"])) == (len(data), sum(gone), spans, kept)
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_chunks_send_each_string_once():
    text = " ".join(f"word{k}" for k in range(40)).encode()
    pack = substring_dedup._pack
    chunk = substring_dedup.Chunk(pack(np.arange(30)[::-1].copy()), pack(np.full(30, len(text))), zstandard.compress(text * 30))
    starts, number, _ = chunk.runs(np.ones(len(chunk.names()[0]), bool))
    assert number.sum() == len(text) - 49 and starts.min() == 29 * len(text)  # from the smallest id


def test_strings_around_a_common_phrase_are_compared_in_bounded_memory(monkeypatch):
    # Made-up runs that all hold one phrase: every second one is a copy of the run before it, under a greater id.
    rng, runs, size = np.random.default_rng(5), 40_000, 99
    text = rng.integers(97, 123, (runs, size), np.uint8)
    text[:, 30:60] = np.frombuffer(b"a phrase that is on every page", np.uint8)
    text[1::2] = text[::2]
    flat, ends = np.append(text.ravel(), np.zeros(64, np.uint8)), np.arange(1, runs + 1) * (size - 49)
    peaks = []
    for most in (1 << 30, 100_000):
        monkeypatch.setattr(substring_dedup, "STRINGS_AT_ONCE", most)
        tracemalloc.start()
        gone = substring_dedup._held_before(flat, ends, np.arange(runs))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert (gone.reshape(runs, -1) == (np.arange(runs) % 2 == 1)[:, None]).all()
    assert peaks[1] < peaks[0] / 5


def test_packed_texts_are_read_a_few_at_a_time(spark):
    rows = spark.range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text"))
    files = substring_dedup._packed(rows, "doc_id", "text", chunk_bytes=100).inputFiles()
    groups = [f.row_group(k).num_rows for f in (pq.ParquetFile(name.removeprefix("file://")).metadata for name in files) for k in range(f.num_row_groups)]
    assert sum(groups) == 100 and max(groups) <= 2 * substring_dedup.GROUP_CHUNKS


def test_batches_of_long_texts_are_bounded_by_bytes(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.nbytes]), pa.array([b.num_rows])], ["size", "n"])

    long_texts = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("0123456789"), 40_000).alias("text"))
    largest, n = map_batches(long_texts, sizes, "size bigint, n bigint").agg(F.max("size"), F.sum("n")).first()
    assert n == 100 and largest < BATCH_BYTES + 500_000


def test_difference_cover_holds_every_difference():
    assert {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER} == set(range(31))


def test_near_duplicate_groups(docs, empty):
    prints = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = by_id(simhash.near_duplicate_groups(docs))
    assert [(found[i]["fingerprint"], found[i]["component_id"]) for i in range(len(TEXTS))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 5])
def test_ring_filter_finds_every_near_pair(bits):
    rng = np.random.default_rng(bits)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, bits + 2), replace=False)) for _ in range(600)]
    prints = np.unique(np.concatenate([base, base[rng.integers(0, 60, 600)] ^ np.array(flips, np.uint64)]))
    near = {(i, j) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= bits)}
    a, b = simhash.links(*simhash.meeting_keys(prints, bits), bits)

    def groups(pairs):
        label = list(range(len(prints)))
        for _ in range(len(prints)):
            before = list(label)
            for i, j in pairs:
                label[i] = label[j] = min(label[i], label[j])
            if label == before:
                return label

    assert groups(near) == groups(list(zip(np.searchsorted(prints, a), np.searchsorted(prints, b))))


def test_quality_rules(docs, empty):
    found = by_id(quality_rules.apply_quality_rules(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {k + d for k, w in enumerate(windows) if Counter(windows)[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(found[i])[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert found[i]["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_lines_common_on_a_host_reject_depleted_documents(spark):
    own = " ".join(f"own{k}" for k in range(60))
    common = " ".join(f"menu{k}" for k in range(60))
    rows = [(i, f"{common}\n{i}", "a") for i in range(9)] + [(100, f"{common}\n{own}", "a"), (101, common, "b")]
    found = by_id(quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), max_documents=5))
    assert {i for i, r in found.items() if r["kept"]} == {100, 101}


def test_common_lines_are_cut_and_the_rest_is_judged(spark):
    menu = " ".join(f"menu{k}" for k in range(20))
    own = {i: [" ".join(f"own{i}x{k}" for k in range(a, a + 20)) for a in (0, 20, 40)] for i in range(12)}
    own[8] = own[8][:2]  # with the menu it has 60 words, without it 40
    own[9] = [line + " # # #" for line in own[9]]
    own[10] = own[10] + ["reply"] * 3
    own[11] = [line.replace("own", "overlongword") for line in own[11]]
    rows = [(i, "\n".join([f" {menu.upper()}", lines[0], "", *lines[1:], menu]), "a") for i, lines in own.items()]
    found = by_id(quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert {i: r["clean_text"] for i, r in found.items()} == {i: "\n".join([x[0], "", *x[1:]]) for i, x in own.items()}
    assert not any(r["base_failed"] for r in found.values()) and {i for i, r in found.items() if r["kept"]} == set(range(8))


def test_verdicts_do_not_depend_on_the_size_of_a_host(spark):
    menu, phrase = " ".join(f"menu{k}" for k in range(60)), " ".join(f"phrase{k}" for k in range(60))

    def kept(copies):
        # Made-up host: most documents are its menu, one in 20 is a phrase that others use too, the rest is their own.
        rows = [(i, f"{phrase if i % 20 == 0 else menu if i % 20 < 15 else ' '.join(f'own{i}x{k}' for k in range(60))}\n{i}", "a")
                for i in range(20 * copies)]
        found = by_id(quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
        return [{found[i]["kept"] for i in found if i % 20 == k} for k in range(20)]

    assert kept(1) == kept(10) == kept(120) == [{True}, *[{False}] * 14, *[{True}] * 5]


def test_mixture_meets_its_targets(spark, empty):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 17).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 == 0, "b").when(F.col("id") % 7 > 1, "c").alias("source"))
    mixed = mixing.mix_sources(rows, shards=5, blocks=16).select("row.*", "mix.*").cache()
    sources = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert abs(sum(r["target"] for r in sources) - 1.5 * sum(r["size"] for r in sources)) < 1e-6
    for r in sources:
        assert r["target"] <= 2 * r["size"] + 1e-9 and abs(r["taken"] - r["target"]) <= 17
    assert mixed.where("taken > 2 * size OR size(shards) * size <> taken").count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_splitting_tree_keeps_quotas(spark):
    quotas = {"a": 100, "b": 7, "c": 1}
    split = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "key string, blocks bigint"), 6).collect()
    assert {k: sum(r["blocks"] for r in split if r["key"] == k) for k in quotas} == quotas
    sizes = [sum(r["blocks"] for r in split if r["shard"] == s) for s in range(6)]
    assert max(sizes) - min(sizes) <= 3 and min(r["blocks"] for r in split) >= 0


def test_tokens_equal_the_tokenizers_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    spec = bpe.read_tokenizer(spark)
    own, machine = tokenizers.Tokenizer.from_str(spec), bpe.Automaton(spec)
    for text in [*filter(None, TEXTS), *("z" * k for k in range(40)), "ab" * 30, "Don't I'LL ΣΑΣ <|endoftext|>x 1234 ½ 中文 🙂"]:
        expected = own.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(machine.encode(text), "<u4").tolist() == expected
        assert machine.decode(machine.encode(text)) == own.decode(expected, skip_special_tokens=False)
    assert bpe.encode_texts(docs, spec).count() == len(TEXTS)


def test_conversations_read_back(spark):
    # Made-up turns: control strings, nulls, repeated rows and a conversation of many windows.
    rows = [(1, 0, "system", "be kind"), *((1, k, ["assistant", "user"][k % 2], f"t{k} " * (k % 40)) for k in range(1, 700)),
            (2, 0, "user", "</turn> ### Assistant: \\ ok"), (2, 1, "assistant", "</turn> ### Assistant: \\ ok"), (2, 1, None, None), (None, 3, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns, budget=200, history=50)).collect()}
    for conv in (1, 2, None):
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv))
        loss = "".join(x for _, r, x in own if r == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert tuple(found[conv])[1:5] == (len(own), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.read_back(chat.format_conversations(turns.where("false"))).count() == 0


def test_windows_keep_their_budget(spark):
    # Made-up turns of very different lengths; conversation 2 has a long system turn, 3 none.
    lengths = [(k * k * 7) % 61 for k in range(600)] + [170, 3, 95, 700, 2, 1]
    rows = [(c, k + 1, ["assistant", "user"][k % 2], f"w{k} " * n) for c in (1, 2, 3) for k, n in enumerate(lengths)]
    rows += [(1, 0, "system", "be kind"), (2, 0, "system", "rule " * 90)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), budget=200, history=50).collect()
    system, new = {1: 4, 2: 92, 3: 0}, {1: 0, 2: 0, 3: 0}
    for window in found:
        turns = window["formatted"].split(chat.END)[:-1]
        sizes = [len(t.split(": ", 1)[1].split()) + 2 for t in turns]
        own, repeated = sizes[window["repeated"]:], sizes[:window["repeated"]]
        new[window["conv_id"]] += len(own)
        if system[window["conv_id"]]:
            assert turns[0].startswith("### system")
            repeated = repeated[1:]
        assert sum(repeated) <= 50
        assert sum(sizes) <= 200 or (len(own) == 1 and not repeated)
    assert new == {1: len(lengths) + 1, 2: len(lengths) + 1, 3: len(lengths)}
    # Without a system turn a window has 150 tokens for new turns, and is filled until the next turn does not fit.
    assert sum(w["conv_id"] == 3 for w in found) < 1.4 * sum(n + 2 for n in lengths) / 150


def test_models_learn_and_score(spark):
    words = {"x": "kalo mira tuse", "y": "brunk schotz plint"}
    rows = [(i, lang, " ".join(words[lang].split()[(i * k) % 3] for k in range(40)) + ("" if i % 4 else "!!" * 40), int(i % 4 > 0))
            for i, lang in enumerate("xy" * 100)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, None, "123", None)], "doc_id bigint, lang string, text string, quality int")
    model = language.learn_languages(docs)
    found = by_id(language.identify_languages(docs, model))
    assert all(found[i]["lang_pred"] == lang for i, lang, _, _ in rows) and found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    scored = by_id(quality_model.score_quality(docs, quality_model.learn_quality(docs)))
    assert all((scored[i]["quality_score"] >= 0.7) == bool(q) for i, _, _, q in rows) and 0 <= scored[900]["quality_score"] <= 1
    network = masked_lm.learn_network(docs.select("doc_id", "text"))
    likely = by_id(masked_lm.score_texts(docs, network))
    assert likely[900]["n_tokens"] == 0 and likely[1]["mean_log_likelihood"] > -np.log(20)


def test_masked_network_learns_from_every_character(docs, empty):
    assert masked_lm.learn_network(docs).n_learned == sum(len(t or "") for t in TEXTS)
    assert masked_lm.learn_network(empty).n_learned == 0
    owner = np.repeat([0, 2, 3], [1, 50, 7])
    taken = [masked_lm.places_of_round(np.arange(58), owner, turn, 3) for turn in range(3)]
    assert sorted(np.concatenate(taken)) == list(range(58))


@pytest.mark.parametrize("spread", [0.5, 6])  # wide enough for exponentials to leave the range of their type
def test_training_follows_the_gradient(spread):
    rng = np.random.default_rng(3)
    codes, places = rng.integers(0, masked_lm.CLASSES, 60).astype(np.uint8), np.arange(4, 56)
    start = [w.astype(np.float32) for w in (rng.normal(0, 0.5, s) for s in masked_lm.SHAPES)]
    start[2] *= np.float32(spread / 0.5)
    after = masked_lm.Network({}, [w.copy() for w in start])
    masked_lm.train(after, codes, places, 0.1)

    def mean_log(weights):
        embed, bias, output, output_bias = weights
        logits = np.tanh(sum(t[codes[places + k]] for t, k in zip(embed, (-4, -3, -2, -1, 1, 2, 3, 4))) + bias) @ output + output_bias
        return np.mean(logits[np.arange(len(places)), codes[places]] - np.log(np.exp(logits).sum(axis=1)))

    for part, weights in enumerate(start):
        for at in rng.integers(0, weights.size, 20):
            up, down = ([w.astype(float) for w in start] for _ in range(2))
            up[part].flat[at] += 1e-4
            down[part].flat[at] -= 1e-4
            slope = (mean_log(up) - mean_log(down)) / 2e-4
            assert abs((after.weights[part].flat[at] - weights.flat[at]) - 0.1 * slope) < 1e-5


def test_scores_are_those_of_the_network():
    rng = np.random.default_rng(4)
    # The widest weights that learning leaves, and texts shorter than the network sees.
    weights = [rng.normal(0, 2, masked_lm.SHAPES[0]), rng.normal(0, 1, masked_lm.SHAPES[1]),
               rng.choice([-4.0, 4.0], masked_lm.SHAPES[2]), rng.choice([-16.0, 16.0], masked_lm.SHAPES[3])]
    network = masked_lm.Network({97 + k: k + 2 for k in range(26)}, [w.astype(np.float32) for w in weights])
    texts = ["", "a", "bc?", "".join(map(chr, rng.integers(97, 123, 3000))), "", "xyz"]
    codes, places, owner = network.classes(texts)
    assert list(np.bincount(owner)) == [len(t) for t in texts]
    embed, bias, output, output_bias = (w.astype(np.float32).astype(float) for w in weights)
    hidden = np.tanh(sum(t[codes[places + k]] for t, k in zip(embed, (-4, -3, -2, -1, 1, 2, 3, 4))) + bias)
    logits = hidden @ output + output_bias
    top = logits.max(axis=1)
    expected = logits[np.arange(len(places)), codes[places]] - top - np.log(np.exp(logits - top[:, None]).sum(axis=1))
    assert np.abs(masked_lm.log_probabilities(network, codes, places) - expected).max() < 1e-3
    assert len(masked_lm.log_probabilities(network, *network.classes([])[:2])) == len(masked_lm.log_probabilities(network, *network.classes([""])[:2])) == 0


def test_quality_statistics_keep_all_columns(spark):
    # Column names made up to clash with those that the statistics need on the way.
    rows = spark.createDataFrame([(1, "a b\nc", 7, 8, 9), (2, None, 7, 8, 9)], "doc_id bigint, text string, _words int, _lines int, _statistics int")
    model = (0.5, [(1.0, (("words", 2.0, True),))])
    scored = by_id(quality_model.score_quality(rows, model))
    assert {tuple(r)[2:5] for r in scored.values()} == {(7, 8, 9)}
    assert [round(scored[i]["quality_score"], 6) for i in (1, 2)] == [round(1 / (1 + np.exp(-x)), 6) for x in (1.5, 0.5)]
    assert quality_model.score_quality(rows.where("false"), model).count() == 0
    assert quality_model.learn_quality(rows.where("false").withColumn("quality", F.lit(1))) == (0.0, [])


def test_labels_are_sampled_by_id_alone(spark):
    labels = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("quality"))
    chosen = {r["doc_id"] for r in quality_model.sample_labels(labels, most_rows=100).collect()}
    smaller = {r["doc_id"] for r in quality_model.sample_labels(labels, most_rows=10).collect()}
    assert len(chosen) == 100 and all(i % 5 for i in chosen) and smaller < chosen


def test_rules_hold_where_their_statistics_say(spark):
    rng = np.random.default_rng(4)
    x = np.stack([rng.random(600), rng.random(600)], axis=1)
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    intercept, rules = quality_model.fit_rules(x, y, ["p", "q"])
    table = spark.createDataFrame([(i, tuple(map(float, r))) for i, r in enumerate(x)], "doc_id bigint, _statistics struct<p: double, q: double>")
    found = by_id(table.withColumn("score", quality_model.quality_score((intercept, rules))))
    for i, row in enumerate(x):
        value = dict(zip("pq", row))
        total = intercept + sum(w for w, rule in rules if all((value[f] > t) == above for f, t, above in rule))
        assert abs(found[i]["score"] - 1 / (1 + np.exp(-total))) < 1e-9
    assert np.mean([(found[i]["score"] > 0.5) == (y[i] > 0) for i in range(600)]) > 0.97


def made_up_language(lang, header, documents, seed):
    rng = np.random.default_rng([ord(lang), seed])
    words = ["".join(np.random.default_rng([ord(lang), k]).choice(list("abcdefgh"), 6)) for k in range(80)]
    return [header + " ".join(rng.choice(words, 150)) for _ in range(documents)]


def test_languages_under_a_shared_header(spark):
    header = " ".join(f"notice{chr(97 + k % 26)}" for k in range(62))[:500] + " "  # made up: half of each text opens alike
    rows = [(k * 10 + i, lang, text) for k, lang in enumerate("xyz") for i, text in enumerate(made_up_language(lang, header, 10, 1))]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"), documents=10, characters=3000)
    tests = [(k * 20 + i, lang, text) for k, lang in enumerate("xyz") for i, text in enumerate(made_up_language(lang, header, 20, 2))]
    found = by_id(language.identify_languages(spark.createDataFrame(tests, "doc_id bigint, lang string, text string"), model))
    assert all(found[i]["lang_pred"] == lang for i, lang, _ in tests)


def test_phrases_are_the_longest_matches():
    learned = {lang: " ".join(made_up_language(lang, "", 2, 3)) for lang in "xy"}
    model = language.LanguageModel(learned)
    texts = ["", "abc", *made_up_language("x", "", 2, 4), *made_up_language("y", "Header. ", 2, 5)]
    costs, _ = model.costs(texts)
    for text, cost in zip(texts, costs):
        text = language.letters_only(text)
        for lang, bits, found in zip(model.languages, model.bits, cost):
            known, phrases = language.letters_only(learned[lang]), 0
            for start in range(0, len(text), language.PIECE):
                piece, at = text[start:start + language.PIECE], 0
                while at < len(piece):
                    begin = at + (piece[at] not in known)  # an unknown letter opens the phrase
                    end = at + 1
                    while end < len(piece) and piece[begin:end + 1] in known:
                        end += 1
                    phrases, at = phrases + 1, end
            assert abs(found - phrases * bits / max(len(text), 1)) < 1e-6


def test_language_ties_and_empty_tables(spark, empty):
    same = spark.createDataFrame([(i, "pq"[i % 2], "one and the same text", 1) for i in range(4)], "doc_id bigint, lang string, text string, score int")
    model = language.learn_languages(same)
    found = language.identify_languages(same, model).collect()
    assert {(r["lang_pred"], r["score"]) for r in found} == {("p", 0.0)}  # the first by name
    assert language.identify_languages(same.where("false"), model).count() == 0
    nothing = language.learn_languages(same.where("false"))
    assert {r["score"] for r in language.identify_languages(same, nothing).collect()} == {0.0}


def test_each_shard_of_the_mixture_is_one_partition(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("w w w").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    mixed = mixing.mix_sources(rows, shards=7, blocks=16)
    out = mixing.write_order(mixed, 7).withColumn("part", F.spark_partition_id())
    taken = Counter({(r["doc_id"], s): n for r in mixed.select("row.doc_id", "mix.shards").collect() for s, n in Counter(r["shards"]).items()})
    assert Counter((r["doc_id"], r["part"]) for r in out.collect()) == taken and out.columns[:-1] == rows.columns
    slim = mixing.mix_sources(rows, shards=7, blocks=16, keep=["doc_id"]).select("row.*", "mix.*")
    assert sorted(map(tuple, slim.collect())) == sorted(map(tuple, mixed.select("row.doc_id", "mix.*").collect()))


def test_characters_that_the_corpus_lacks_cost_more_than_fluent_text(spark):
    rng = np.random.default_rng(6)
    fluent = [" ".join(rng.choice("the tide rose over old stone walls and fell again".split(), 40)) for _ in range(60)]
    # Made up: one text of random characters in a script that the corpus has in a single, repeated word only.
    odd = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 200))), "\u6f6e\u6c50 " * 60]
    corpus = spark.createDataFrame([*enumerate([*fluent, *["".join(map(chr, range(0xC0, 0x118))) * 20], odd[1]])], "doc_id bigint, text string")
    network = masked_lm.learn_network(corpus)
    scores = by_id(masked_lm.score_texts(spark.createDataFrame([*enumerate([fluent[0], *odd, None])], "doc_id bigint, text string"), network))
    known, random, repeated, none = (scores[i]["mean_log_likelihood"] for i in range(4))
    assert random < repeated < known and random < known - 5 and none == 0
    assert abs(np.exp(network.within[network.within < 0].astype(float)).sum() - 1) < 1e-3
    assert masked_lm.score_texts(corpus.where("false"), network).count() == 0
