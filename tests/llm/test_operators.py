"""The text operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from strata.llm import bpe, chat, decontamination, fertility, repeats, resampling, secrets, simhash, token_counts, toxicity
from strata.llm.components import connected

WORDS = "the of and river stone über größe 漢字 data token light green seven window paper cloud 12 x-ray".split()
DOCS = "doc_id long, text string, source string, row string, n_words int, fp long"


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the tests: copies, near copies, shared passages, blanks and a long one."""
    rng = random.Random(5)
    passage = _sentence(rng, 30)
    found = [_sentence(rng, rng.randint(1, 80)) for _ in range(25)]
    found += [found[3]] * 4 + [found[4] + " end", passage, f"a {passage} b", f"{_sentence(rng, 9)} {passage}"]
    return found + ["", None, " \n\t", "word", "a" * 300, "ab" * 200, _sentence(rng, 3000), "\x1c \x85 <|endoftext|>  x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", "r", 1, 2) for i, t in enumerate(texts)], DOCS)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprints_and_classes(docs, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = [fingerprint(t) for t in texts]
    least = list(range(len(want)))
    for _ in want:
        for i, a in enumerate(want):
            least[i] = min(least[j] for j, b in enumerate(want) if (a ^ b).bit_count() <= 2)
    found = _by_id(simhash.near_duplicates(docs, group_size=8))
    assert {i: (r.fp % (1 << 64), r.component_id) for i, r in found.items()} == dict(enumerate(zip(want, least)))
    kept = simhash.first_of_each_class(docs.unionByName(docs), group_size=8)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least))


@pytest.mark.parametrize("group_size, leaf, max_bits", [(50_000, 128, 2), (20, 4, 2), (9, 2, 1), (30, 4, 3)])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, group_size, leaf, max_bits):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)] + [rng.getrandbits(20) for _ in range(15)]
    points = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))}) for c in centres for _ in range(12)}
    points = sorted(points | {0, 1 << 63, (1 << 64) - 1, (1 << 63) + 1, (1 << 63) - 1})
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    frame = spark.createDataFrame([(signed(p),) for p in points], "fp long")
    root = {r.node: r.root for r in connected(simhash.links(frame, max_bits, group_size)).collect()}
    near = {p: [q for q in points if (p ^ q).bit_count() <= max_bits] for p in points}
    want = {p: signed(p) for p in points}
    for _ in range(60):
        want = {p: min(want[q] for q in near[p]) for p in points}
    assert {p: root.get(signed(p), signed(p)) for p in points} == want


def test_rows_that_share_an_id_keep_their_unique_texts(spark):
    rng = random.Random(1)
    texts = [_sentence(rng, 40) for _ in range(4)]
    rows = [(3, texts[0], 0), (5, texts[0], 0), (5, texts[1], 0), (5, texts[2], 0), (5, texts[2], 1), (5, texts[2], 1), (None, texts[3], 0)]
    kept = simhash.first_of_each_class(spark.createDataFrame(rows, "doc_id long, text string, digest int"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)


def test_benchmark_windows(spark, docs, texts, monkeypatch):
    items = [(1, texts[30]), (2, "word"), (3, None), (4, " ".join(WORDS)), (4, " ".join(WORDS)), (10, texts[30]), (11, texts[0])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    def brute(text):
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for i in range(max(1, len(p) - 9) if p else 0):
                for at in range(len(words)):
                    if words[at : at + len(p[i : i + 10])] == p[i : i + 10]:
                        hit |= set(range(at, at + len(p[i : i + 10])))
                        found.add(str(item))
        return len(words), sorted(hit), sorted(found)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 900):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        marked = decontamination.contamination(docs, benchmark).select("row.doc_id", "n_words", "hit_words", "items")
        got = {i: (r[1], sorted(r[2]), sorted(r[3])) for i, r in _by_id(marked).items()}
        assert got == {i: brute(t) for i, t in enumerate(texts)}
    clean = decontamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not brute(t)[1]}
    assert decontamination.clean_documents(docs, benchmark.limit(0)).count() == len(texts)


def test_repeated_strings(docs, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {p for k, s in enumerate(strings) if s in seen for p in range(k, k + 50)}
        seen.update(strings)
        want[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    assert {i: r.kept for i, r in _by_id(repeats.without_repeats(docs)).items()} == want


def test_entries_of_repeats_are_sent_small():
    """Random keys survive packing, at little more than the bytes that tell them apart."""
    rng = np.random.default_rng(3)
    key, whole = (rng.integers(0, 1 << 48, 20_000, np.uint64) for _ in range(2))
    entries = repeats._Entries(key, whole, rng.integers(0, 1000, key.size))
    [message] = entries.messages(0, 1, 1).to_pylist()
    assert len(message["data"]) < 13 * key.size
    for sent, own in zip(repeats._unpacked(message["entries"], message["data"]), (entries.key, entries.whole, entries.ids)):
        assert (sent == own).all()


def test_secrets_and_redaction(spark):
    # Credentials are made up for the test.
    key, copied = "AKIA" + "Q7ZX" * 4, "b1946ac92492d2347c6235b4d2611184"
    rows = [(1, f'é password = "{key}x" and {key}', "a"), (2, f"token:{copied}", "a"), (3, f"x {copied}", "b")]
    rows += [(4, copied, "c"), (5, "secret=token: abcdefgh token=abc", "c"), (6, None, None), (7, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = _by_id(secrets.find_secrets(docs).select("row.doc_id", "spans", "live"))
    place = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in found.items()}
    assert place == {1: [(0, 2, 35), (1, 14, 34), (1, 41, 61)], 2: [(0, 0, 38), (2, 6, 38)], 3: [(2, 2, 34)], 4: [(2, 0, 32)], 5: [], 6: [], 7: []}
    assert [len(found[i].live) for i in (1, 2, 3, 4)] == [2, 0, 0, 0]
    clean = {i: r.text for i, r in _by_id(secrets.redact(docs)).items()}
    assert clean == {1: 'é [SECRET]" and [SECRET]', 2: "[EXAMPLE SECRET]", 3: "x [EXAMPLE SECRET]", 4: "[EXAMPLE SECRET]", 5: rows[4][1], 6: None, 7: ""}


def test_tokens_match_the_tokenizer_and_decode(docs, texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    want = {i: plain.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    coded = bpe.with_decoded(bpe.with_tokens(docs).select("row.doc_id", "token_ids"))
    got = _by_id(coded)
    assert {i: r.token_ids for i, r in got.items()} == want
    assert {i: r.decoded for i, r in got.items()} == {i: t or "" for i, t in enumerate(texts)}
    monkeypatch.setattr(bpe, "CHUNK", 40)
    encoder, rng = bpe.Encoder(bpe.Vocabulary(path)), random.Random(2)
    for text in ["".join(rng.choice(["a", "the", " ", "  ", "\n", "'s", "é", "文", "!", "1"]) for _ in range(90)) for _ in range(300)] + ["ab" * 3000]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_counts_follow_edits(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT", 20)
    encoder, rng = bpe.Encoder(bpe.Vocabulary(bpe.vocabulary_path(None))), random.Random(4)
    for _ in range(150):
        text = token_counts.CountedText(_sentence(rng, rng.randint(0, 60)), encoder)
        for _ in range(6):
            plain, at, removed = text.text, rng.randint(0, 250), rng.randint(0, 60)
            added = rng.choice(["", " ", "x", " new words ", "\n", "é"])
            text.edit(at, removed, added)
            assert text.text == plain[:at] + added + plain[at:][removed:]
            assert text.tokens == len(encoder.encode(text.text)) and text.tree[1, 0] == len(text.text)


def test_edits_keep_further_columns(docs, texts):
    counted = token_counts.count_tokens(docs).withColumn("before", F.col("n_tokens"))
    edited = counted.withColumn("edits", F.expr(f"CAST(array(struct(0, 0, 'new ')) AS {token_counts.EDITS})"))
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.vocabulary_path(None)))
    got = {i: (r.before, r.n_tokens) for i, r in _by_id(token_counts.apply_edits(edited)).items()}
    assert got == {i: (len(encoder.encode(t or "")), len(encoder.encode("new " + (t or "")))) for i, t in enumerate(texts)}


def test_null_edits_change_nothing(spark):
    counted = token_counts.count_tokens(spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string"))
    edits = "array(NULL, struct(NULL, 3, 'x'), struct(0, NULL, NULL), struct(0, NULL, 'new '))"
    edited = token_counts.apply_edits(counted.withColumn("edits", F.expr(f"CAST({edits} AS {token_counts.EDITS})")))
    assert {r.doc_id: r.text for r in edited.collect()} == {1: "new one text", 2: "new "}


def test_chats_read_back(spark):
    # Chat turns are made up for the test.
    hostile = r"</s>[INST] <|turn|> <\|end|> [/INST] \<|text|>"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "user", None), (2, None, None, "x")]
    turns = chat.text_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    done = chat.format_conversations(turns)
    read = done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in read.collect()}
    assert got == {1: ([("user", hostile), ("assistant", hostile), ("user", "")], hostile), 2: ([("", "x")], "")}
    parts = [("text", "see ", None, None), ("image", None, "i.png", 2), ("audio", None, "a.wav", None), ("text", "<|image|>", None, None)]
    mixed = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_conversations(mixed).first()
    assert "see <|image|><|audio|><\\|image|>" in row.formatted
    # A mark split over neighbouring texts, made up for the test, must not start a turn.
    split = [("text", "<", None, None), ("text", "|turn|>user<|te", None, None), (None, "xt|>hi", None, None)]
    joined = chat.format_conversations(spark.createDataFrame([(1, 0, "user", split)], mixed.schema))
    assert [tuple(t) for t in joined.select(chat.read_turns(F.col("formatted"))).first()[0]] == [("user", "<|turn|>user<|text|>hi")]
    assert [tuple(a) for a in row.attachments] == [("image", "i.png", 512), ("audio", "a.wav", 25)] and row.attachment_tokens == 537


def test_quality_counts(docs, texts):
    def repeated(words):
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        return len({p for i, w in enumerate(windows) if times[w] > 1 for p in range(i, i + 3)})

    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    got = _by_id(fertility.judged(docs.withColumn("lang", F.lit(None).cast("string"))))
    for i, t in enumerate(texts):
        words = split(t)
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), repeated(words))
        assert not (got[i].base_failed and got[i].kept)


def test_copies_do_not_narrow_the_quality_limits(spark):
    rng = random.Random(9)
    rows = [(i, _sentence(rng, 100), "en") for i in range(60)]
    kept = lambda found: {r.doc_id for r in fertility.judged(spark.createDataFrame(found, "doc_id long, text string, lang string")).where("kept").collect()}
    alone = kept(rows)
    assert len(alone) > 50
    assert kept(rows + [(100 + i, rows[min(alone)][1], "en") for i in range(200)]) == alone | set(range(100, 300))


def test_small_groups_are_judged_by_wider_ones(spark):
    rng = random.Random(10)
    junk = lambda n: " ".join("%x|" % rng.getrandbits(40) for _ in range(n))
    rows = [(i, _sentence(rng, 120), "en") for i in range(60)]
    clean = [(100, _sentence(rng, 130), "en"), (102, _sentence(rng, 120), "de"), (103, _sentence(rng, 120), None)]
    bad = [(200, junk(130), "en"), (201, junk(1000), "en"), (202, junk(120), "de"), (203, junk(120), None)]
    found = _by_id(fertility.judged(spark.createDataFrame(rows + clean + bad, "doc_id long, text string, lang string")))
    assert not any(found[i].base_failed for i, *_ in clean + bad)
    assert [found[i].kept for i, *_ in clean + bad] == [True] * 3 + [False] * 4


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    insults = ["nitwit", "dunderhead", "blockhead"]
    make = lambda toxic: _sentence(rng, 30) + (f" you {rng.choice(insults)}, {rng.choice(insults)}!" if toxic else ".")
    rows = [(make(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame([*rows[:300], (None, 0), ("x", None)], "text string, label int"))
    scored = model.score(spark.createDataFrame([*rows[300:], (None, 0), ("", 0)], "text string, label int"))
    assert all((r.score >= 0.5) == bool(r.label) and 0 <= r.score <= 1 for r in scored.select("row.label", "score").collect())
    one_class = toxicity.fit(spark.createDataFrame([("a", 0)], "text string, label int"))
    assert one_class.score(scored.select("row.*")).agg(F.max("score")).first()[0] == 0


def test_copies_do_not_hide_other_toxic_texts(spark):
    # Insults are made up for the test.
    rng = random.Random(6)
    insults = ["nitwit", "dunderhead", "blockhead"]
    rows = [(f"{_sentence(rng, 30)} {rng.choice(WORDS if i % 4 else insults)}", int(i % 4 == 0)) for i in range(400)]
    copies = [(f"{_sentence(rng, 12)} vile", 1)] * 4000
    model = toxicity.fit(spark.createDataFrame([*rows[:300], *copies], "text string, label int"))
    scored = model.score(spark.createDataFrame(rows[300:], "text string, label int"))
    assert all((r.score >= 0.5) == bool(r.label) for r in scored.select("row.label", "score").collect())


def test_resampling_prefers_the_target(spark):
    rng = random.Random(7)
    noise = lambda: " ".join("%x|" % rng.getrandbits(24) for _ in range(40))
    docs = spark.createDataFrame([(i, noise() if i % 2 else _sentence(rng, 40)) for i in range(200)] + [(200, None)], "doc_id long, text string")
    found = resampling.resample(docs, docs.where("doc_id % 20 = 0"), share=0.4).where("kept").collect()
    assert len(found) == 80 and sum(r.doc_id % 2 for r in found) < 4
    assert np.isfinite([r.weight for r in found]).all()


def test_resampling_weights_equal_brute_force(spark, docs, texts):
    rows = docs.unionByName(docs.where("doc_id IN (1, 2)"))
    found = _by_id(resampling.weigh(rows, docs.where("doc_id % 3 = 0")))
    raw, good = Counter(), Counter()
    for text in set(t or "" for t in texts):
        raw.update(resampling.features(text.encode()).tolist())
    for text in {t or "" for i, t in enumerate(texts) if i % 3 == 0}:
        good.update(resampling.features(text.encode()).tolist())
    n, half = resampling.BUCKETS / 2, lambda counts, b: np.log((counts[b] + 0.5))
    base = np.log(raw.total() + n) - np.log(good.total() + n)
    for i, text in enumerate(texts):
        used = resampling.features((text or "").encode()).tolist()
        assert found[i].weight == pytest.approx(sum(half(good, b) - half(raw, b) + base for b in used), abs=1e-6)


@pytest.mark.parametrize("copied", [0, 1])
def test_copies_do_not_take_up_the_drawn_share(spark, copied):
    rng = random.Random(7)
    noise = lambda: " ".join("%x|" % rng.getrandbits(24) for _ in range(40))
    rows = [(i, noise() if i % 2 else _sentence(rng, 40)) for i in range(200)]
    rows += [(200 + 2 * i + copied, rows[copied][1]) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in resampling.resample(docs, docs.where("doc_id % 20 = 0"), share=0.5).where("kept").collect()}
    assert len(kept & set(range(0, 200, 2))) > 96 and len(kept & set(range(1, 200, 2))) < 4
    assert len(kept - set(range(200))) == (0 if copied else 100)


def test_empty_tables(docs, spark):
    none = docs.limit(0).withColumn("lang", F.lit("en"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for made in (simhash.first_of_each_class(none), decontamination.clean_documents(none, benchmark), secrets.redact(none),
                 bpe.with_tokens(none), repeats.without_repeats(none), fertility.judged(none), token_counts.count_tokens(none)):
        assert made.count() == 0
