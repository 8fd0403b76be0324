"""The corpus jobs on small made-up rows: against brute force, round trips and held-out rows.

All texts here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from railstar.llm import (
    chat,
    exact_dedup,
    fingerprints,
    language_id,
    lm_scoring,
    mixing,
    packing,
    quality,
    simhash,
    token_matrices,
)
from railstar.llm.tokens import ID_TYPE, default_tokenizer_path, word_tokenizer
from railstar.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept int, size int"
ENGLISH = "the cat and a dog ran over that hill with his old friend when it was raining".split()
GERMAN = "der hund und die katze liefen über den hügel weil es nicht mehr regnete für sie".split()


def sentence(words: list[str], n: int, rng: random.Random) -> str:
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


def made_up_rows(n: int = 60, seed: int = 1) -> list[tuple]:
    """Texts in two languages with copies, near copies and odd rows among them."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, lang = (ENGLISH, "en") if i % 3 else (GERMAN, "de")
        text = " ".join(sentence(words, rng.randint(3, 12), rng) for _ in range(rng.randint(1, 9)))
        rows.append((i, text, lang, f"s{i % 4}", "clash", 1, 2))
    rows += [(100 + i, rows[5][1], "en", "s0", None, None, None) for i in range(4)]
    rows += [(200, rows[7][1].replace(" ", " \n "), "en", None, None, None, None),
             (201, None, None, None, None, None, None), (202, "", "en", "s1", None, None, None),
             (203, "  \t", "en", "s1", None, None, None), (204, "12 + 3 !", "en", "s2", "", 0, 0),
             (None, "Nobody knows this one.", "en", "s2", None, None, None),
             (3, rows[3][1], "de", "s3", "clash", 1, 2),
             (205, " ".join(sentence(ENGLISH, 9, rng) for _ in range(900)), "en", "s1", "", 0, 0)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    path = new_work_dir(spark, "made-up")
    spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    path = new_work_dir(spark, "empty")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def texts_of(docs) -> Counter:
    return Counter((r.doc_id, r.text) for r in docs.collect())


# ---------------------------------------------------------------- tokens

@pytest.mark.parametrize("text", [
    "It's a DOG, isn't it? 3.14 (yes)...", "Überall ÉTÉ niño ǅ ſ", "ΣΑΣ İstanbul é ́a",
    "a\x1cb\x85c　d \x00", "<|endoftext|> <|ENDOFTEXT|>x", "日本語 テスト ①", "", " \n\t"])
def test_words_one_by_one_give_the_ids_of_the_whole_text(text):
    tokenizer = word_tokenizer(default_tokenizer_path())
    whole = tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode(text), ID_TYPE).tolist() == whole


def ids_of(text: str | None) -> list[int]:
    return np.frombuffer(word_tokenizer(default_tokenizer_path()).encode(text),
                         ID_TYPE).tolist() + [2]


@pytest.mark.parametrize("capacity,windows", [(64, 4), (4096, 64)])
def test_online_packing_loses_no_token_and_pads_once(docs, capacity, windows):
    pieces = packing.pack_sequences(docs, default_tokenizer_path(), capacity=capacity,
                                    open_windows=windows, tasks_per_merge=2).collect()
    found = defaultdict(list)
    for p in pieces:
        found[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, ID_TYPE).tolist()))
    expected = Counter()
    for (doc_id, text), n in texts_of(docs).items():
        ids = ids_of(text)
        expected[doc_id, len(ids)] += n
        together = sorted(found[doc_id, len(ids)])
        assert sum(len(piece) for _, piece in together) == n * len(ids)
        for start, piece in together:
            assert piece == ids[start:start + len(piece)]
    assert set(found) == set(expected)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    ends = []
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        ends.append(end)
    assert max(ends) <= capacity and sum(end < capacity for end in ends) <= 1


def test_best_fit_decreasing_agrees_with_a_plain_search():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        best = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
        if not fits:
            rooms.append(50)
        rooms[best] -= n
    packed = token_matrices.best_fit_decreasing(lengths, 50)
    assert sorted(i for s in packed for i in s) == list(range(400))
    assert sorted(50 - sum(lengths[i] for i in s) for s in packed) == sorted(rooms)


def test_matrices_hold_every_token_and_restart_positions(docs):
    rows = token_matrices.token_matrices(docs, default_tokenizer_path(), capacity=128,
                                         pool_tokens=3000).collect()
    tokens = Counter()
    for r in rows:
        ids, at = np.frombuffer(r.ids, ID_TYPE), np.frombuffer(r.position_ids, ID_TYPE)
        assert len(ids) == len(at) == 128
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert at[a:b].tolist() == list(range(b - a))
            tokens.update((doc_id, start + i, t) for i, t in enumerate(ids[a:b].tolist()))
    expected = Counter()
    for (doc_id, text), n in texts_of(docs).items():
        for i, t in enumerate(ids_of(text)):
            expected[doc_id, i, t] += n
    assert tokens == expected


# ---------------------------------------------------------------- scores and labels

def test_language_model_counts_exactly_and_beats_word_frequencies(docs):
    marked = docs.withColumn("held_out", F.col("doc_id") % 5 == 1)
    rows = lm_scoring.score_texts(marked).collect()
    split = lambda text: [*(text or "").encode().lower().split(), b""]
    train = Counter(w for (i, text), n in texts_of(docs).items() if i is None or i % 5 != 1
                    for w in split(text) for _ in range(n))
    total = sum(train.values())
    expected = Counter()
    for (doc_id, text), n in texts_of(docs).items():
        words = split(text)
        base = sum(np.log10((train[w] + 0.5) / (total + 0.5 * (len(train) + 1))) for w in words)
        expected[doc_id, len(words), sum(w in train for w in words), round(base, 6)] += n
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == expected
    assert {r.train_tokens for r in rows} == {total}
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_contexts_are_learned_from_the_whole_corpus(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "rstuvwxyz")
    rows = [(i, passage, i > 2) for i in range(11)]
    large = spark.range(100, 104).select("id", F.expr("repeat('x', 16000000)"), F.lit(False))
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").union(large)
    found = [r for r in lm_scoring.score_texts(docs).collect() if r.held_out]
    assert len(found) == 8 and np.ptp([r.score for r in found]) < 1e-6
    assert all(r.score > r.base_score / 2 for r in found)


def test_scores_do_not_depend_on_how_tokens_are_dealt_out(docs):
    """Small tasks also split the contexts of frequent words."""
    marked = docs.withColumn("held_out", F.col("doc_id") % 5 == 1)
    layout = lm_scoring.survey(marked, 3, 300)
    assert layout.tasks > 3 and layout.depth.max() > 0
    whole, dealt = [sorted(lm_scoring.score_texts(marked, task_tokens=n).collect(), key=str)
                    for n in (1 << 20, 300)]
    counts = lambda r: (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5))
    assert Counter(map(counts, whole)) == Counter(map(counts, dealt))
    total = sum(r.score for r in whole)
    assert abs(sum(r.score for r in dealt) - total) < 0.02 * abs(total)


def test_stored_tokens_take_little_space():
    """Made-up texts of frequent words: eight bytes for each of a token's words would be 24."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    layout = lm_scoring.Layout(3, 4, [w.encode() for w in words])
    rows = [(i, i, False, sentence(words, 500, rng)) for i in range(200)]
    blocks = [b for _, b in lm_scoring._deal(layout, 50_000)(iter(rows)) if b[0] == "tokens"]
    assert sum(len(pickle.dumps(b)) for b in blocks) < 8 * 200 * 501


def test_seating_stays_consistent():
    rng = np.random.default_rng(5)
    context = np.sort(rng.integers(0, 9, 200))
    customers = rng.integers(0, 30, 200)
    r = lm_scoring.Restaurants(context, 0.5, 1.0)
    r.seat(customers)
    above = np.full(200, 1 / 200)
    for _ in range(20):
        r.resample(above, rng)
        assert (r.tables >= np.minimum(customers, 1)).all() and (r.tables <= customers).all()
    assert (r.tables[customers == 1] == 1).all() and (r.tables[customers == 0] == 0).all()
    assert np.allclose(np.bincount(context, r.probability(above)),
                       1 - (1 - np.bincount(context, above)) * r.open_share()
                       / (1.0 + r.in_context))


@pytest.mark.parametrize("customers", [2, 40, 3000])
@pytest.mark.parametrize("weight", [0.5, 60.0, 5000.0])
def test_all_customers_of_a_pair_are_seated_anew(customers, weight):
    discount, ways = 0.6, np.array([0.0, 1.0])
    for c in range(1, customers):
        t = np.arange(c + 2)
        ways = np.append(ways, 0) * (c - discount * t) + weight * np.append(0, ways)
        ways /= ways.sum()
    mean = ways @ np.arange(customers + 1)
    spread = np.sqrt(ways @ (np.arange(customers + 1) - mean) ** 2)
    r = lm_scoring.Restaurants(np.zeros(4000, int), discount, 1.0)
    r.seat(np.full(4000, customers))
    above = np.full(4000, weight / r.open_share()[0])
    r.resample(above, np.random.default_rng(3))
    assert abs(r.tables.mean() - mean) < 0.1 * spread + 0.01 * mean
    assert abs(r.tables.std() - spread) < 0.1 * spread + 0.01


def test_languages_of_held_out_texts(docs):
    learn = docs.where("doc_id % 2 = 0")
    rows = language_id.identify_languages(docs, learn).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    for r in rows:
        if any(c.isalpha() for c in r.text or ""):
            assert r.lang_pred == r.lang
        else:
            assert (r.lang_pred, r.score) == ("und", 0.0)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, "".join(sentence(ENGLISH, 8, rng).replace(" ", " " if i % 4 else " $$ ")
                        for _ in range(4))) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels.where("doc_id < 200")).collect()
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scored if 200 <= r.doc_id < 400]
    assert np.mean(right) > 0.95


# ---------------------------------------------------------------- copies

def test_exact_copies_and_a_second_batch(spark, docs):
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "index"), buckets=4)
    rows = exact_dedup.mark_copies(docs, index).collect()
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r.text)].append(r)
    for members in groups.values():
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert sum(r.kept for r in members) == 1
        assert {(r.keep_id, r.group_size) for r in members} == {(min(ids, default=None), len(members))}
        assert len({r.text_sha256 for r in members}) == 1
    again = exact_dedup.mark_copies(docs, index).collect()
    assert not any(r.kept for r in again)
    assert {(r.doc_id, r.keep_id) for r in again} == {(r.doc_id, r.keep_id) for r in rows}
    assert index.entries().count() == len(groups)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    n = max(1, len(words) - 2)
    shingles = [b" ".join(words[i:i + 3]) for i in range(n)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_agree_with_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.fingerprint & (1 << 64) - 1 for r in rows}
    assert prints == {plain_simhash(text) for _, text in texts_of(docs)}
    part = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            for q in prints:
                if (p ^ q).bit_count() <= 2:
                    part[p] = part[q] = min(part[p], part[q])
    first = {}
    for r in rows:
        p = part[r.fingerprint & (1 << 64) - 1]
        if r.doc_id is not None:
            first[p] = min(first.get(p, r.doc_id), r.doc_id)
    assert all(r.component_id == first.get(part[r.fingerprint & (1 << 64) - 1]) for r in rows)


@pytest.mark.parametrize("n,flips", [(1, 1), (2, 1), (700, 3), (3000, 5)])
def test_gray_index_finds_every_close_pair(n, flips):
    rng = np.random.default_rng(n)
    centres = rng.integers(0, 1 << 63, 5, np.uint64)
    prints = centres[rng.integers(0, 5, n)]
    for _ in range(flips):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 24, n, np.uint64))
    prints = np.unique(prints)
    rng.shuffle(prints)
    found = {(a, b) for x, y in simhash.close_pairs(prints, 2) for a, b in zip(x.tolist(), y.tolist())}
    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert found == {(a, b) for a, b in np.argwhere(close).tolist() if a < b}


def test_nodes_catch_pairs_that_differ_anywhere(spark):
    pairs = [(0x0123456789ABCDEF ^ 1 << a ^ 1 << b,) for a in range(0, 63, 7) for b in range(a, 63, 5)]
    prints = spark.createDataFrame(pairs + [(0x0123456789ABCDEF,)], "fingerprint long").distinct()
    found = {frozenset(r) for r in simhash.near_links(prints, 2).collect()}
    values = [r[0] for r in prints.collect()]
    assert found == {frozenset((a, b)) for a in values for b in values
                     if a != b and (a ^ b).bit_count() <= 2}


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = spark.createDataFrame([(1, "One two. Three!\nFour"), (2, "Four\nThree! One two."),
                                  (3, "One two. Three!"), (4, "Four")], "k int, text string")
    sums = {r.k: r.sums for r in fingerprints.text_fingerprints(rows, ["k"], "text").collect()}
    assert sums[1] == sums[2] != sums[3]
    assert sums[1] == [a + b for a, b in zip(sums[3], sums[4])]


def test_edit_of_a_text_without_punctuation_leaves_most_passages(spark):
    words = [f"word{i}" for i in range(400)]
    edited = words[:300] + [f"new{i}" for i in range(100)]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "k int, text string")
    sums = fingerprints.text_fingerprints(rows, ["k"], "text")
    pair = sums.where("k = 1").select(F.col("sums").alias("a")).crossJoin(
        sums.where("k = 2").select(F.col("sums").alias("b")))
    assert pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] > 0.5


def test_edited_texts_and_likeness(docs):
    rows = fingerprints.compare_with_edits(docs).collect()
    ordered = sorted(((i is not None, i or 0, t or "") for (i, t), n in texts_of(docs).items()
                      for _ in range(n)))
    expected = Counter()
    for at, (known, doc_id, text) in enumerate(ordered):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + ordered[(at + 1) % len(ordered)][2][:cut]
        expected[doc_id if known else None, len(text),
                 hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == expected
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    long = [r for r in rows if r.doc_id == 205]
    assert long[0].near_edited > 0.6 and len({r.fingerprint for r in rows if r.doc_id in
                                              (5, 100, 101, 102, 103)}) == 1


# ---------------------------------------------------------------- mixing and chat

def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((r.text or "").encode().split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    weights = dict(zip(["s0", "s1", "s2", "s3", None], [5, 2, 1, 5, 2]))
    low, high = 0.0, 1e6
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * sizes[s], w * level) for s, w in weights.items())
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    for source, weight in weights.items():
        assert target[source] == pytest.approx(min(2 * sizes[source], weight * level))
        assert abs(taken[source] - target[source]) <= max(
            [r.size for r in rows if r.source == source]) / 2 + 1
    again = mixing.mix_sources(docs).collect()
    assert Counter((r.doc_id, r.copies) for r in again) == Counter((r.doc_id, r.copies) for r in rows)
    assert mixing.repeated(mixing.mix_sources(docs)).count() == sum(r.copies for r in rows)


def test_conversations_that_begin_longer_ones_are_dropped(spark):
    # Invented chat turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
             (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "bye"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "hey"),
             (4, 0, "user", "hi"), (4, 1, "assistant", "hey"),
             (5, 0, "user", "hi"), (6, 0, None, None), (None, 0, "user", "lost"),
             (2, 2, "user", "bye")]
    rows = chat.render_chats(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.n_turns for r in rows} == {2: 3, 3: 2, 6: 1}
    assert next(r.text for r in rows if r.conv_id == 3) == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhey<|im_end|>\n")


# ---------------------------------------------------------------- empty tables

def test_empty_tables_give_no_rows(spark, empty):
    path = default_tokenizer_path()
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "index"), buckets=2)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (packing.pack_sequences(empty, path), token_matrices.token_matrices(empty, path),
                   lm_scoring.score_texts(empty.withColumn("held_out", F.lit(False))),
                   language_id.identify_languages(empty, empty), mixing.mix_sources(empty),
                   exact_dedup.mark_copies(empty, index), simhash.near_duplicates(empty),
                   quality.score_quality(empty, empty.selectExpr("doc_id", "1 AS quality")),
                   fingerprints.compare_with_edits(empty), chat.render_chats(turns)):
        assert result.count() == 0
