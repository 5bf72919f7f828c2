"""Corpus operators on small made-up tables, against plain restatements of their results."""

import collections
import hashlib
import itertools
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (
    chat, components, decontamination, language, packing, quality, scoring, sentences, sharding, simhash, suffixes,
)
from ledgerlens.session import shared_root

DOCS = "doc_id bigint, text string, lang string, at string, end string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, empty, blank, repeated, tied and very long texts, made up for these tests."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "Gray", "fox.", "jumps", "über", "zwei", "!", "a", "and\n", "river?", "日本"]
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "same same " * 40]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    return [*texts, texts[10], texts[11], texts[10] + " tail", " ".join(rng.choices(vocabulary, k=20_000))]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    """The texts with columns whose names also occur inside the operators, and one row twice."""
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[12]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_statistics_match_a_plain_count(docs, odd_texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs, [0.0] * 64).collect()}
    assert {"lang", "at", "end"} <= set(got[0].asDict())
    for i, text in enumerate(odd_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = collections.defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k : k + 3])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (len(words) >= 50 and 100 * len(repeated) <= 50 * len(words))


def test_repeated_words_of_very_long_texts(spark):
    n = (1 << 20) + 5000
    texts = [(0, "same " * n), (1, " ".join(map(str, range(70_000))) + " 5 6 7 8")]
    judged = quality.judge_quality(spark.createDataFrame(texts, "doc_id bigint, text string"), [0.0] * 64)
    assert {r.doc_id: (r.n_words, r.n_repeat_words) for r in judged.collect()} == {0: (n, n), 1: (70_004, 8)}


def test_quality_rejects_text_unlike_trusted_text(spark):
    rng = random.Random(1)
    good, bad = [f"w{n}" for n in range(60)], [f"w{n}%%%" for n in range(60)]
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choices(bad if i % 4 == 0 else good, k=200))) for i in range(200)], "doc_id bigint, text string")
    labels = docs.where("doc_id % 3 = 0").select("doc_id", F.expr("int(doc_id % 4 <> 0)").alias("quality"), F.lit(0).alias("toxic"))
    weights = quality.gram_weights(docs, quality.trusted_sample(labels))
    judged = quality.judge_quality(docs, weights).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in judged} == {i for i in range(200) if i % 4}


def test_quality_rejects_a_few_toxic_words_in_ordinary_text(spark):
    """The texts are made up; ``badword`` and its like stand for insults."""
    rng = random.Random(9)
    text = lambda toxic: " ".join([*rng.choices([f"w{n}" for n in range(900)], k=300), *(rng.sample(["badword", "worseword", "vileword"], 2) if toxic else [])])
    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(400)], "doc_id bigint, text string")
    labels = docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), F.expr("int(doc_id % 5 = 0)").alias("toxic"))
    weights = quality.gram_weights(docs, quality.trusted_sample(labels))
    judged = quality.judge_quality(docs, weights, toxic_words=quality.learn_toxic_words(docs, labels))
    kept = {r.doc_id for r in judged.where("kept AND doc_id >= 300").select("doc_id").collect()}
    assert kept == {i for i in range(300, 400) if i % 5}


def test_fingerprints_and_groups_match_brute_force(docs, odd_texts):
    import xxhash

    def simhash_of(text):
        words = words_of(text)
        shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash_of(t) for t in odd_texts]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = min(group[i], group[j])
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(odd_texts) + 1
    assert all((int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], group[r.doc_id]) for r in rows)


def test_one_row_of_every_near_duplicate_group_stays(spark):
    texts = [" ".join(random.Random(n).choices("abcdefghijklmnop", k=80)) for n in range(5)]
    rows = [(7, texts[0]), (7, texts[0]), (3, texts[0]), (4, texts[1]), (4, texts[1]), (None, texts[1]),
            (None, texts[2]), (None, texts[2]), (None, texts[3]), (-5, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    ids = {r.text: r.doc_id for r in kept}
    assert [ids[texts[n]] for n in (0, 1, 4)] == [3, 4, -5]
    assert ids[texts[2]] != ids[texts[3]] and max(ids[texts[2]], ids[texts[3]]) < -5


def test_large_group_of_near_copies_is_one_component(spark):
    prints = [(n, sum(1 << b for b in range(12) if n >> b & 1)) for n in range(1 << 12)]
    nodes = spark.createDataFrame(prints, "node bigint, fingerprint bigint")
    links = simhash.close_links(nodes)
    assert links.count() < 40 * len(prints)
    assert components.connected_components(links).where("component <> 0").count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 500: 500, 501: 500}


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abcé \n", k=150)) for _ in range(5)]
    texts = [None, "", "aaaa" * 20, "short", base[0], base[0]]
    for _ in range(50):
        start = rng.randint(0, 100)
        texts.append(rng.choice(base)[start : start + rng.randint(5, 50)] + "".join(rng.choices("xyzé", k=rng.randint(1, 30))))
    raw, size = [(t or "").encode() for t in texts], 20
    seen = collections.Counter(t[i : i + size] for t in raw for i in range(len(t) - size + 1))
    ids = [None if i == 7 else i for i in range(len(texts))]
    got = {r.doc_id: bytes(r.text) for r in suffixes.remove_repeated_strings(
        spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string"), size).collect()}
    for i, t in zip(ids, raw):
        gone = {k for s in range(len(t) - size + 1) if seen[t[s : s + size]] > 1 for k in range(s, s + size)}
        assert got[i] == bytes(b for k, b in enumerate(t) if k not in gone)


def test_suffix_levels_merge_geometrically(spark):
    index = suffixes.SuffixIndex(spark, 20)
    rng = random.Random(2)
    for n in range(6):
        index.add(spark.createDataFrame([(n, "".join(rng.choices("abcdef", k=3000)))], "doc_id bigint, text string"))
        sizes = [size for size, _ in index.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_repeated_passage_goes_but_its_first_copy_stays(spark):
    passage = "A passage of some length stands here. It goes on for one more sentence."
    texts = [f"First words. {passage} An end.", f"Other words\n{passage} Another end.", "First words.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_spans) for r in sentences.remove_repeated_sentences(rows).collect()}
    assert got == {0: (texts[0], 0), 1: ("Other words\nAnother end.", 1), 2: (texts[2], 0), 3: ("", 0), 4: ("", 0)}


def test_repeated_sentences_are_found_without_storing_all_runs(spark):
    passage = "A passage of some length stands here. It goes on for one more sentence."
    rows = spark.createDataFrame([(i, f"Words {i}. {passage}") for i in (1, 2, 3, 3)], "doc_id bigint, text string")
    stored = lambda: set(Path(shared_root(spark)).rglob("part-*"))
    before = stored()
    cut = sentences.remove_repeated_sentences(rows).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, cut)) == [(1, 0), (2, len(passage)), (3, len(passage)), (3, len(passage))]
    assert stored() == before


def test_passage_shared_by_all_documents_is_spread(spark):
    passage = "A passage of some length stands here. It goes on for one more sentence."
    rows = spark.createDataFrame([(i, passage) for i in [None, *range(400)]], "doc_id bigint, text string").coalesce(1)
    runs = sentences.sentence_runs(rows)
    assert runs.groupBy("run").count().agg(F.max("count")).first()[0] == 1
    assert [r.doc_id for r in runs.where("NOT repeats").collect()] == [None]


def made_up_passage(kind):
    """A passage of about 200 words without a plain full stop inside, made up for the test."""
    rng = random.Random(kind)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=6))
    if kind == "dialogue":
        return " ".join(f'"{word()} {word()} {word()} {word()} {word()}."' for _ in range(40))
    if kind == "chinese":
        return "".join("".join(chr(rng.randint(0x4E00, 0x9F00)) for _ in range(12)) + "。" for _ in range(20))
    return " ".join(word() for _ in range(200))


@pytest.mark.parametrize("kind", ["dialogue", "chinese", "one sentence", "one word"])
def test_repeated_passage_without_full_stops_goes(spark, kind):
    passage = "again " * 200 if kind == "one word" else made_up_passage(kind)
    words = lambda seed: " ".join("".join(random.Random(f"{seed}{n}").choices("nopqrstuvw", k=7)) for n in range(70))
    texts = [(i, f"{words(i)} {passage} {words(i + 10)}") for i in (1, 2)] + [(None, f"{words(3)} {passage}"), (4, words(4))]
    got = {r.doc_id: r for r in sentences.remove_repeated_sentences(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    size = len(passage.encode())
    assert got[4].n_removed == 0
    cut = [got[i].n_removed for i in (1, 2, None)]
    if kind == "one word":  # it also repeats within the first document
        assert min(cut) > 0.8 * size
    else:  # a null id comes first
        assert cut[2] == 0 and min(cut[:2]) > 0.85 * size
    assert max(cut) <= size + 1
    assert all(words(i).split()[:50] == got[i].text.split()[:50] for i in (1, 2))


def test_contained_items_match_exact_containment(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randint(0, 400)}"
    items = [[word() for _ in range(rng.randint(3, 50))] for _ in range(20)]
    texts = []
    for n in range(80):
        part = list(items[n % 20])
        if len(part) > 8 and n % 3 == 0:
            part[rng.randrange(len(part))] = "other"
        texts.append([*(word() for _ in range(n * 20)), *part[: None if n % 5 else 6], *(word() for _ in range(n))])
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)}
    expected = {(d, i) for d, t in enumerate(texts) for i, q in enumerate(items)
                if len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))}
    table = lambda rows, key: spark.createDataFrame([*((i, " ".join(w).upper()) for i, w in enumerate(rows)), (99, None)], f"{key} bigint, text string")
    found = decontamination.contained_items(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)


def test_packed_pieces_hold_every_token_once(docs, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), capacity=64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.length, r.ids_crc32))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    import zlib
    for i, text in enumerate(odd_texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for start, length, crc in sorted(by_doc[i]):
            assert start == at and crc == zlib.crc32(ids[start : start + length].tobytes())
            at += length
        assert at == len(ids)
    for pieces in by_sequence.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces).bit_count() == 1


@pytest.mark.parametrize("capacity, longest", [(64, 63), (64, 150), (50, 49), (256, 40)])
def test_a_document_joins_the_cheapest_sequence_with_room(capacity, longest):
    """Placements equal a search through all sequences for every document."""
    draw = np.random.default_rng(capacity + longest)
    lengths = [int(n) for n in draw.integers(1, longest + 1, 300)]
    whole = sum(n // capacity for n in lengths)
    pieces = packing.pack_lengths(lengths, capacity)
    size = collections.Counter()
    for _, _, n, s, _ in pieces:
        size[s] += n
    rooms = {s: n for s, n in size.items() if s >= whole}
    cost = {s: (capacity - n) * (1 + packing.QUADRATIC * capacity) for s, n in rooms.items()}
    expected = []
    for n, doc in sorted(((n % capacity, doc) for doc, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1])):
        start = lengths[doc] - n
        fits = any(room >= n for room in rooms.values())
        while n:
            if fits:
                s = min((cost[s], s) for s, room in rooms.items() if room >= n)[1]
            else:
                s = min((-room, cost[s], s) for s, room in rooms.items() if room)[2]
            take = min(n, rooms[s])
            expected.append((doc, start, take, s, size[s] - rooms[s]))
            rooms[s] -= take
            cost[s] = cost[s] + take + packing.QUADRATIC * take * take
            n, start = n - take, start + take
    assert [p for p in pieces if p[3] >= whole] == expected and not any(rooms.values())


def test_shards_are_minimal_and_keep_equal_texts_together(docs, odd_texts):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert len(rows) == len(odd_texts) + 1
    homes, slots = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        homes[odd_texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_large_group_of_equal_texts_leaves_no_shard_empty(spark):
    texts = [*["same text " * 10] * 400, *["other text"] * 600, *(f"text number {n} " * 5 for n in range(1000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sizes, homes = collections.Counter(), collections.defaultdict(set)
    for r in sharding.shard_documents(docs, shards=16).collect():
        sizes[r.shard] += r.size
        homes[r.shard].add(texts[r.doc_id])
    assert sorted(sizes) == list(range(16))
    shared = [sizes[s] for s in sizes if len(homes[s]) > 1]
    assert len(shared) >= 14 and max(shared) < 1.1 * min(shared)


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_smallest_capacity(shards):
    rng = random.Random(shards)
    for _ in range(50):
        sizes = [rng.choice([1, 2, 40, rng.randint(1, 30)]) for _ in range(rng.randint(1, 40))]
        capacity = max(sizes)
        while True:
            used, filled = 1, 0
            for size in sizes:
                used, filled = (used + 1, size) if filled + size > capacity else (used, filled + size)
            if used <= shards:
                break
            capacity += 1
        found, cuts = sharding.smallest_capacity(np.array(sizes), shards)
        parts = np.split(np.array(sizes), cuts)
        assert found == capacity == max(part.sum() for part in parts)
        assert len(parts) == shards and all(map(len, parts)) or len(sizes) < shards


def test_document_that_holds_thousands_of_items(spark):
    words = [[f"w{n}x{k % 17}" for k in range(20)] for n in range(4000)]
    items = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(words)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, " ".join(x for w in words for x in w)), (2, " ".join(words[7]))], "doc_id bigint, text string")
    found = decontamination.contained_items(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, n) for n in range(4000)] + [(2, 7)]


def test_conversations_read_back_as_written(spark):
    """The turns are made up; their texts imitate the template's own control strings."""
    rng = random.Random(3)
    parts = ["<", "|", "\\", "<|end|>", "\n", "<|turn|>", "<|text|>", "<|next|>", "é", "😀", r"\### Assistant: </turn> ok"]
    turns = [(c, t, rng.choice(["user", "assistant", "assistant", None]), rng.choice([None, "".join(rng.choices(parts, k=6))]))
             for c in range(100) for t in range(rng.randint(1, 8))]
    read = {r.conv_id: r for r in chat.digest_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    for conv in range(100):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        trained = "".join(t for r, t in own if r == "assistant")
        assert read[conv].n_turns == len(own) and read[conv].loss_chars == len(trained)
        assert read[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert read[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ção", "lh", "que", "os"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(200) for lang in [rng.choice(list(syllables))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id bigint, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 150"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i >= 150)
    assert found[900].lang_pred == found[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())


def test_language_with_few_different_texts_is_learned(spark):
    few = ["kalo mitu kami lotu", "tuka milo kaka tumi", "lolo mimi katu loka"]
    rows = [*((text, "zz") for text in few * 1000), *((f"schung einver {'ung' * (n % 9)} verein", "bb") for n in range(9))]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, text string, lang string")
    model = language.learn_languages(docs, per_language=10)
    found = language.identify_language(docs.where("doc_id < 3"), model).collect()
    assert [r.lang_pred for r in found] == ["zz"] * 3


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    import math
    rng = random.Random(8)
    words = [[f"{a}{b}{end}" for a in "abcd" for b in "efgh"] for end in ("xx", "yy")]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=60))) for i in range(300)] + [(900, None), (901, "never seen")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    scored = {r.doc_id: r for r in scoring.score_texts(docs, scoring.train_model(docs.where("doc_id < 250"))).collect()}
    counts = collections.Counter(w for i, t in rows if i < 250 for w in [*t.split(), "\n"])
    space = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, text in rows:
        tokens = [*(text or "").split(), "\n"]
        assert (scored[i].n_tokens, scored[i].n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert scored[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / space) for t in tokens))
    assert all(scored[i].score > scored[i].base_score + 5 for i in range(250, 300))


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    results = [
        quality.judge_quality(empty, quality.gram_weights(empty, quality.trusted_sample(labels))),
        simhash.near_duplicates(empty), sentences.remove_repeated_sentences(empty), suffixes.remove_repeated_strings(empty),
        decontamination.contained_items(empty, items), packing.pack_documents(empty), sharding.shard_documents(empty),
        language.identify_language(empty, language.learn_languages(empty)), chat.digest_conversations(turns),
        scoring.score_texts(empty, scoring.train_model(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_columns_whose_names_they_use_themselves(spark, tmp_path):
    words = lambda seed: " ".join("".join(random.Random(f"{seed}-{n}").choices("abcdefgh", k=6)) for n in range(80)) + "."
    passage = "One sentence that stands in both of the documents. Another sentence follows it at once."
    rows = [(i, f"{words(i)} {passage}", f"mine {i}", -i, 0) for i in range(4)] + [(9, "too short", "mine 9", -9, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string, n_removed int, n_chars bigint")
    spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert good.columns == docs.columns
    assert sorted((r.doc_id, r.kept) for r in good.collect()) == [(i, f"mine {i}") for i in range(4)]
    cut = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert [cut[i].n_removed for i in range(4)] == [0, -1, -2, -3]
    assert [passage in cut[i].text for i in range(4)] == [True, False, False, False]
    assert all(r.n_chars == len(r.text) for r in cut.values())


def test_mixer_learns_within_a_short_document():
    classes = np.array([3, 200] * 20, dtype=np.uint8)
    untrained = np.zeros(scoring._BASES[-1], dtype=np.float32)
    one, two = scoring._class_log2(np.concatenate([classes[:20], classes]), np.array([0, 20, 60]), untrained)
    assert -8 * 20 < one < 0 and two > 2 * one


def test_scores_do_not_depend_on_how_tokens_are_laid_out(monkeypatch):
    draw = np.random.default_rng(4)
    sizes = [1, 90, 7, 33, 33, 2]
    classes, bounds = draw.integers(0, 256, sum(sizes)).astype(np.uint8), np.cumsum([0, *sizes])
    odds = draw.normal(size=scoring._BASES[-1]).astype(np.float32)
    alone = [scoring._class_log2(classes[a:b], np.array([0, b - a]), odds)[0] for a, b in itertools.pairwise(bounds)]
    for tokens, side_by_side in ((1, 512), (10, 512), (10, 2), (1000, 4)):
        monkeypatch.setattr(scoring, "_LAID_OUT", tokens)
        monkeypatch.setattr(scoring, "SIDE_BY_SIDE", side_by_side)
        assert scoring._class_log2(classes, bounds, odds) == pytest.approx(alone)
