"""Token alignment, sequence packing and the filter audit on small made-up rows, against brute-force statements."""

import hashlib
import itertools
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallybook.llm import alignment, bpe, filter_audit, packing
from tallybook.llm.byte_tokens import ByteTokens

#: Made up for the tests: null, empty, blank, repeated and very long texts, other scripts, and strings of special tokens.
TEXTS = [None, "", " ", "a", "  two  spaces \n\n and\tlines", "the same text", "the same text", "Žluťoučký kůň 中文 🙂 ½",
         "holds ▁ itself", "<|endoftext|> </s> <0x41>", "word " * 3000, "antidisestablishmentarianism " * 7, "\x00\x01", "x" * 5000]
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, length int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_byte_tokens_equal_the_tokenizers_library(spark, tokenizer):
    own = ByteTokens(bpe.read_tokenizer(spark, os.path.join(FOLDER, "byte_bpe_50k.json")))
    for special in (True, False):
        tokenizer.encode_special_tokens = not special
        for text in filter(None, TEXTS):
            assert own.encode(text, special).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def brute_force_alignment(tokenizer):
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    tokenizer.encode_special_tokens = True
    byte = {c: b for b, c in bpe._byte_characters().items()}

    def spans(parts):
        ends = list(itertools.accumulate(len(p) for _, p in parts))
        return [(e - len(p), e, i) for (i, p), e in zip(parts, ends)]

    documents = []
    for text in TEXTS:
        text = text or ""
        a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
        if not text or not b"".join(p for _, p in a) == b"".join(p for _, p in b) == (" " + text).encode():
            a, b = [], []
        a, b = spans(a), spans(b)
        shared = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *shared], shared)]
        pairs, k = [], 0
        for s, e, i in a:
            while k and b[k - 1][1] > s:
                k -= 1
            while k < len(b) and b[k][0] < e:
                if b[k][1] > s:
                    pairs.append((i, b[k][2]))
                k += 1
        documents.append((len(a), len(b), groups, pairs))
    counts = Counter(p for *_, pairs in documents for p in pairs)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(a, b, len(groups), len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, pairs in documents]


@pytest.mark.parametrize("most_pairs", [1, 50, 1_000_000])
def test_alignment(docs, tokenizer, most_pairs):
    found = {r[0]: tuple(r)[1:] for r in alignment.alignment_statistics(docs, alignment.read_pair(), most_pairs=most_pairs).collect()}
    expected = brute_force_alignment(tokenizer)
    assert [found[i] for i in range(len(TEXTS))] == expected and expected[8] == (0,) * 6 + ("",)


def test_alignment_of_no_documents_and_of_repeated_ids(docs):
    pair = alignment.read_pair()
    assert alignment.alignment_statistics(docs.where("false"), pair).count() == 0
    same = docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("bigint"))
    assert [r["n_a"] for r in alignment.alignment_statistics(same.union(same), pair).collect()] == [1, 1]


def test_pieces_read_back(spark, docs, tokenizer):
    tokenizer.encode_special_tokens = False
    spec = bpe.read_tokenizer(spark, os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, spec, capacity=1024, end_token=2).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.concatenate([np.frombuffer(r["token_ids"], "<u4") for r in own]).tolist() == ids
        assert [r["start"] for r in own] == [0, *itertools.accumulate(r["length"] for r in own)][:-1]
        assert all(r["length"] == 1024 for r in own[1:]) and all(r["ids_crc32"] == zlib.crc32(r["token_ids"]) for r in own)
    assert packing.token_pieces(docs.where("false"), spec).count() == 0


def fewest_by_search(lengths, capacity):
    """The true least number of sequences, by trying every choice."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[k]}:
            rest = list(rooms)
            rest.remove(room)
            place(k + 1, [*rest, room - lengths[k]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_no_packing_beats_the_bound():
    rng, met = np.random.default_rng(5), 0
    for _ in range(150):
        lengths = sorted(rng.integers(1, 21, 9).tolist(), reverse=True)
        fewest, bound = fewest_by_search(lengths, 20), packing.fewest_sequences(np.bincount(lengths, minlength=21))
        assert bound <= fewest <= packing.best_fit(np.array(lengths), 20)[0].max() + 1
        met += bound == fewest
    assert met > 130


@pytest.mark.parametrize("pieces_a_task, excess", [(200, 1.03), (1500, 1.01), (10_000, 1.002)])
def test_packing_fills_sequences(spark, pieces_a_task, excess):
    lengths = np.random.default_rng(1).integers(1, 101, 3000).tolist()
    rows = spark.createDataFrame([(i % 1000 or None, n, bytes([n])) for i, n in enumerate(lengths)], "doc_id bigint, length int, token_ids binary")
    packed = packing.pack(rows, capacity=100, pieces_a_task=pieces_a_task)
    found = packed.collect()
    assert Counter(r["length"] for r in found) == Counter(lengths)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *itertools.accumulate(n for _, n in own)][:-1] and sum(own[-1]) <= 100
    assert len(sequences) <= packing.fewest_sequences(np.bincount(lengths, minlength=101)) * excess
    assert packing.join_pieces(packed).count() == len(sequences)


def test_pieces_that_fit_nowhere_have_no_sequence(spark):
    rows = spark.createDataFrame([(1, None), (2, 0), (3, 11), (4, 10), (4, 10)], "doc_id bigint, length bigint")
    assert Counter((r["doc_id"], r["sequence_id"] is None) for r in packing.pack(rows, 10).collect()) == {(1, True): 1, (2, True): 1, (3, True): 1, (4, False): 2}
    assert packing.pack(rows.where("false"), 10).count() == 0


def test_merges_leap_over_stretches():
    rng = np.random.default_rng(2)
    for spread in (30, 1000):
        lists = [sorted(set(rng.integers(0, spread, n).tolist())) for n in (0, 1, 20, 300)]
        members = Counter(sum(1 << k for k, ids in enumerate(lists) if i in ids) for i in range(spread))
        del members[0]
        assert filter_audit.merged_sizes(lists) == members
    assert filter_audit.leap(list(range(0, 2000, 2)), 3, 1001) == 501


@pytest.mark.parametrize("ids_per_range", [7, 4096])
def test_filter_audit(spark, ids_per_range):
    rng = np.random.default_rng(3)
    rows = [(i * 3, ["p", "q", None][i % 3], *(bool(x) for x in rng.random(4) < 0.4)) for i in range(200)]
    rows += [(1000, "alone", False, False, None, True), *[(None, "none", True, False, False, False)] * 3]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, x boolean, y boolean, z boolean, mark boolean")
    filters = {"X": F.col("x"), "Y": F.col("y"), "Z": F.col("z")}
    found = filter_audit.audit_filters(docs, filters, {"good": F.col("mark")}, F.coalesce("source", F.lit("")), ids_per_range=ids_per_range)
    expected = {}
    for part in {r[1] or "" for r in rows}:
        own = {r[0]: (dict(zip("XYZ", r[2:5])), r[5]) for r in rows if (r[1] or "") == part}.values()
        shapley = Counter()
        for order in itertools.permutations("XYZ"):
            left = list(own)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                shapley[name] += len(gone)
                fail = [d for d in own if d[0][name]]
                expected[part, "".join(order), step] = [len(left), len(gone), len(fail) - len(gone),
                                                        sum(not any(d[0][o] for o in "XYZ" if o != name) for d in fail), sum(d[1] for d in gone), name]
        for key, row in expected.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == expected
    assert filter_audit.audit_filters(docs.where("false"), filters, {}, F.col("source")).count() == 0


def test_later_copies(spark):
    rows = spark.createDataFrame([(5, "a"), (3, "a"), (3, "a"), (None, "a"), (None, "b"), (9, None)], "doc_id bigint, digest string")
    found = Counter((r["doc_id"], r["digest"], r["is_copy"]) for r in filter_audit.later_copies(rows, "digest").collect())
    assert found == {(5, "a", True): 1, (3, "a", False): 2, (None, "a", True): 1, (None, "b", False): 1, (9, None, False): 1}
