"""Operators on documents against brute force, exact round trips and odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from storelens.llm import (
    components, decontamination, jaccard, language_id, language_model, packing, quality, sharding, token_counts,
)
from tests.conftest import sf_dir

SCHEMA = "doc_id long, text string, size string, shard string, lang string, held_out boolean"
#: Made-up texts: null, empty, blank, short, repeated, unusual white space and long.
ODD = [
    None, "", " \n\t ", "one", "One two three", "a b c d e f " * 30, "x y  z\r\n\r\nw   v", "é" * 3000,
    " " * 20_000 + "end", " " * 2_000_000 + "end", "a <|endoftext|> b", "q" * 20_000, "### $$$ %%% &&& " * 9, "same line of text here\n" * 12, "One two three", "\U0001f600 ok 12345",
]


def words(text, fold=True):
    text = text or ""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text) if fold else text
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x", "y", "en", False) for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")


def test_quality_measures_match_a_plain_count(odd, documents):
    for docs in (odd, documents):
        texts = {r.doc_id: r.text for r in docs.collect()}
        found = quality.quality_rules(docs).collect()
        assert len(found) == len(texts)
        for row in found:
            text = texts[row.doc_id] or ""
            own = words(text, fold=False)
            grams = defaultdict(list)
            for i in range(len(own) - 4):
                grams[tuple(own[i : i + 5])].append(i)
            repeated = {j for at in grams.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
            lines = [line for line in text.split("\n") if words(line)]
            assert row.n_words == len(own)
            assert row.word_chars == sum(map(len, own))
            assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
            assert row.n_dup_lines == len(lines) - len(set(lines))
            assert row.n_repeat_words == len(repeated)
            assert row.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
            assert not (row.base_failed and row.kept)


def test_quality_keeps_good_documents(spark, documents):
    labels = spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    docs = spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet")
    shares = dict(
        quality.quality_rules(docs).where("n_words >= 10").join(labels, "doc_id").groupBy("quality").agg({"kept": "count_if"})
        .join(quality.quality_rules(docs).where("n_words >= 10").join(labels, "doc_id").groupBy("quality").count(), "quality")
        .selectExpr("quality", "`count_if(kept)` / count").collect()
    )
    assert shares[1] > 0.98 and shares[0] < 0.05


def test_packing_is_a_round_trip(odd, documents):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for docs in (odd, documents):
        pieces = packing.pack(docs).collect()
        by_doc, by_window = defaultdict(list), defaultdict(list)
        for p in pieces:
            assert len(p.token_ids) == 4 * p.length > 0
            by_doc[p.doc_id].append(p)
            by_window[p.sequence_id].append(p)
        for row in docs.collect():
            ids = []
            for p in sorted(by_doc.pop(row.doc_id), key=lambda p: p.start):
                assert p.start == len(ids)
                ids += np.frombuffer(p.token_ids, "<u4").tolist()
            assert ids == [*plain.encode(row.text or "", add_special_tokens=False).ids, 0] and p.doc_tokens == len(ids)
        assert not by_doc
        for window in by_window.values():
            filled = 0
            for p in sorted(window, key=lambda p: p.offset):
                assert p.offset == filled
                filled += p.length
            assert filled <= 1024 and filled & (filled - 1) == 0


def test_packer_closes_windows_when_too_many_are_open():
    packer = packing.Packer(size=16, max_open=3)
    rng = np.random.default_rng(1)
    given, got = Counter(), Counter()
    for doc, n in enumerate(rng.integers(1, 40, 200)):
        given[doc] = n
        for window in packer.add(doc, np.arange(n, dtype="<u4")):
            got.update({d: 0 for d, *_ in window})
            for d, _, ids, _ in window:
                got[d] += len(ids)
        assert packer.n_open <= 3
    for window in packer.close():
        for d, _, ids, _ in window:
            got[d] += len(ids)
    assert got == given


def test_shards_are_even_and_gapless(spark, odd, documents):
    copies = spark.createDataFrame([(10_000 + i, "copy " * 60, "", "", "", False) for i in range(400)], SCHEMA)
    mixed = documents.select("doc_id", "text").unionByName(copies.select("doc_id", "text"))
    for docs, shards in ((odd, 3), (documents, 5), (mixed, 7)):
        rows = sharding.shard(docs, shards=shards).select("doc_id", "text", "size", "shard", "slot").collect()
        assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
        sizes, slots = Counter(), defaultdict(list)
        for r in rows:
            assert r["size"] == len((r.text or "").encode()) + 16
            sizes[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        largest = max(r["size"] for r in rows)
        assert all(abs(sizes[i] - sum(sizes.values()) / shards) <= largest + 0.05 * sum(sizes.values()) / shards for i in range(shards))


def test_ranges_of_one_shard_keep_its_slots_gapless(documents):
    rows = sharding.shard(documents.select("doc_id", "text"), shards=4, range_bytes=20_000).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 4 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def brute_groups(texts, n, num, den):
    sets = {}
    for i, text in texts.items():
        own = words(text)
        sets[i] = {tuple(own[j : j + n]) for j in range(len(own) - n + 1)} or ({tuple(own)} if own else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and den * len(sets[i] & sets[j]) >= num * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_match_brute_force(spark, odd):
    """Families of made-up texts whose copies differ in none to a third of their words."""
    rng = np.random.default_rng(3)
    texts = {i: t for i, t in enumerate(ODD)}
    for _ in range(25):
        base = [f"w{x}" for x in rng.integers(0, 3000, rng.integers(5, 260))]
        for _ in range(rng.integers(1, 12)):
            copy = list(base)
            for at in rng.integers(0, len(base), rng.integers(0, max(2, len(base) // 25))):
                copy[at] = f"W{rng.integers(0, 3000)}"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for n, num, den, exact in ((4, 85, 100, False), (5, 80, 100, False), (4, 85, 100, True)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, n, num, den, exact).collect()}
        assert found == brute_groups(texts, n, num, den)


def test_copies_of_a_text_send_their_keys_once(spark, monkeypatch):
    shared_keys = jaccard._shared_keys

    def checked(entries):
        assert len(np.unique(entries)) == len(entries)
        return shared_keys(entries)

    monkeypatch.setattr(jaccard, "_shared_keys", checked)
    copies = spark.range(500).selectExpr("id doc_id", "'one text that is there many times, word for word' text").coalesce(1)
    assert {r.component_id for r in jaccard.similar_groups(copies).collect()} == {0}


def ties(sets, similarity):
    """The pairs of sets that become candidates."""
    entries = np.concatenate([jaccard.sketch_keys(s, similarity) for s in sets])
    return [] if not len(entries) else [tuple(r.values()) for batch in jaccard._shared_keys(entries) for r in batch.to_pylist()]


@pytest.mark.parametrize("exact", [False, True])
def test_similar_sets_become_candidates(exact):
    """Pairs of random sets that are only just similar."""
    rng = np.random.default_rng(8)
    for num, den in ((85, 100), (80, 100)):
        similarity = jaccard.Similarity(num, den, exact)
        for a in (*range(1, 25), 150, 170, 300, 1000, 3000):
            for b in range(a, a * den // num + 1, 1 + a // 12):
                common = next(c for c in range(1, a + 1) if c == a or similarity.similar(c, a, b))
                if common == b:
                    continue  # equal sets are one set
                for _ in range(20):
                    all_of = rng.integers(0, 1 << 63, a + b - common, dtype=np.uint64)
                    one, other = np.sort(all_of[:a]), np.sort(np.append(all_of[:common], all_of[a:]))
                    assert ties((one, other), similarity), (num, a, b, common)


def test_no_choice_of_differing_shingles_hides_a_similar_pair():
    """The differing shingles are made up one by one, each to leave the pair the fewest common keys."""
    rng = np.random.default_rng(4)
    similarity = jaccard.Similarity(85, 100)
    for size in (40, 90, 130, 170):
        one = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        keys, other = jaccard.sketch_keys(one, similarity)["key"], one
        while similarity.similar(size, size, len(other) + 1):
            tried = [np.sort(np.append(other, x)) for x in rng.integers(0, 1 << 63, 60, dtype=np.uint64)]
            other = min(tried, key=lambda s: len(np.intersect1d(keys, jaccard.sketch_keys(s, similarity)["key"])))
        assert ties((one, other), similarity), size


def test_pages_of_one_template_are_no_candidates():
    """Made-up pages that share half of their shingles: four times the pages bring no large cluster."""
    rng = np.random.default_rng(3)
    similarity = jaccard.Similarity(80, 100)
    for size in (60, 200, 900):
        template = rng.integers(0, 1 << 63, size // 2, dtype=np.uint64)
        for pages in (250, 1000):
            own = rng.integers(0, 1 << 63, (pages, size - size // 2), dtype=np.uint64)
            assert len(ties([np.unique(np.append(template, x)) for x in own], similarity)) <= pages // 50


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.component_id for r in jaccard.similar_groups(docs).collect()} == {0}


def test_components_of_a_random_graph(spark):
    rng = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (300, 2))] + [(i, i + 1) for i in range(500, 560)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    label = {x: x for link in links for x in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert found == {x: c for x, c in label.items() if any(x in link and link[0] != link[1] for link in links)}


def test_passages_are_found_and_others_left_alone(spark):
    """Made-up passages in made-up texts: whole, in upper case, with every fifth
    word changed, and with only a third of the words left."""
    rng = np.random.default_rng(2)
    some = lambda n: [f"word{x}" for x in np.where(rng.random(n) < 0.4, rng.integers(0, 30, n), rng.integers(30, 9000, n))]
    items = [some(n) for n in (15, 30, 59)]
    docs = {}
    for i, item in enumerate(items):
        changed = [w if j % 5 else "other" for j, w in enumerate(item)]
        lost = [w if not j % 3 else f"gone{j}" for j, w in enumerate(item)]
        for j, text in enumerate((item, [w.upper() for w in item], changed, lost)):
            docs[10 * i + j] = " ".join([*some(300), *text, *some(200)])
    docs |= {100 + i: " ".join(some(400)) for i in range(50)} | {200: None, 201: ""}
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(frame, benchmark).collect()}
    assert found == {(10 * i + j, i) for i in range(3) for j in range(3)}
    assert decontamination.find_passages(frame, benchmark.where("false")).count() == 0


def test_passages_of_a_large_benchmark_are_found_next_to_each_other(spark):
    """Made-up passages, ten in a row as in a copied test file, and single ones in made-up prose."""
    rng = np.random.default_rng(6)
    some = lambda n: [f"word{x}" for x in np.where(rng.random(n) < 0.5, rng.zipf(1.5, n) % 300, rng.integers(300, 9000, n))]
    items = [some(n) for n in rng.integers(15, 60, 3000)] + [some(n) for n in (4, 7, 160, 400)]
    docs, wanted = {}, set()
    for doc in range(300):
        own = rng.choice(len(items), 10, replace=False) if doc < 150 else [len(items) - 300 + doc]
        docs[doc] = " ".join(w for i in own for w in (items[i] if doc < 150 else [*some(200), *items[i], *some(100)]))
        wanted |= {(doc, int(i)) for i in own}
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(frame, benchmark).where("covered = 1").collect()}
    assert not wanted - found


def test_common_subsequence():
    assert decontamination.common_subsequence([1, 2, 3, 4], [9, 1, 3, 9, 4, 2]) == 3
    assert decontamination.common_subsequence(list(range(150)), list(range(149, -1, -1))) == 1
    assert decontamination.common_subsequence([5, 5], [5]) == 1


def test_model_probabilities_sum_to_one_and_beat_single_words(spark, documents):
    docs = documents.selectExpr("doc_id", "text", "doc_id % 5 = 0 held_out")
    model = language_model.train(docs.where("not held_out"))
    rows = language_model.score(docs, model).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and sum(r.score for r in held) > sum(r.base_score for r in held)
    counts = Counter(w for r in docs.where("not held_out").collect() for w in [*words(r.text), None])
    n, v = sum(counts.values()), len(counts)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows[:50]:
        own = [*words(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    tiny = spark.createDataFrame([(1, "a b a b c a"), (2, "b a c")], "doc_id long, text string")
    model = language_model.train(tiny)
    tokens, _ = language_model.tokens(np.frombuffer(b"a b c", np.uint8), np.array([0, 5]))
    after = lambda before: (np.full(5, before) >> np.uint64(32) << np.uint64(32)) | (np.append(tokens, 12345 << 40).astype(np.uint64) >> np.uint64(32))
    for before in (*tokens, language_model.START, np.uint64(99 << 40)):
        assert (10 ** model.log10(after(before))).sum() == pytest.approx(1)


def plain_scores(texts, train, order):
    """log10 probability of each text under a model that is counted in dictionaries."""
    pad = lambda text: ["<s>"] * (order - 1) + words(text) + ["</s>"]
    grams = lambda text: zip(*(pad(text)[i:] for i in range(order)))
    levels = [Counter(g for t in train for g in grams(t))]
    while len(next(iter(levels[-1]))) > 1:
        shorter = Counter()
        for gram, n in levels[-1].items():
            shorter[gram[1:]] += n if gram[1] == "<s>" else 1
        levels.append(shorter)
    known = []
    for counts in reversed(levels):
        kinds = Counter(counts.values())
        taken = language_model.discounts(dict(zip(("ones", "twos", "threes", "fours"), (kinds[i] for i in range(1, 5)))))
        total, rest = Counter(), Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            rest[gram[:-1]] += taken[min(n, 3)]
        known.append((counts, taken, total, rest))

    def probability(gram):
        p = 1 / (len(levels[-1]) + 1)
        for i, (counts, taken, total, rest) in enumerate(known):
            own = gram[order - 1 - i :]
            if total[own[:-1]]:
                p = (counts[own] - taken[min(counts[own], 3)] + rest[own[:-1]] * p) / total[own[:-1]]
        return p

    return {i: sum(np.log10(probability(g)) for g in grams(t)) for i, t in texts.items()}


def test_model_scores_match_a_plain_count(spark, documents):
    """Besides the documents, made-up texts with frequent words, and one whose last
    word follows from the word before last only."""
    docs = documents.selectExpr("doc_id", "text", "doc_id % 5 = 0 held_out").unionByName(
        spark.createDataFrame(
            [(-1, "a b " * 400 + "a c a d", False), (-2, "", False), (-3, None, True), (-4, "red door opens", True)]
            + [(-10 - i, f"{x} door {y}", False) for i, (x, y) in enumerate([("red", "opens"), ("blue", "shuts")] * 9)],
            "doc_id long, text string, held_out boolean",
        )
    )
    texts = {r.doc_id: r.text for r in docs.collect()}
    train = [r.text for r in docs.where("not held_out").collect()]
    found = {}
    for order in (2, 3):
        found[order] = {r.doc_id: r.score for r in language_model.score(docs, language_model.train(docs.where("not held_out"), order)).collect()}
        assert found[order] == pytest.approx(plain_scores(texts, train, order), rel=1e-6)
    assert found[3][-4] > found[2][-4] + 0.2
    with pytest.raises(ValueError):
        language_model.train(docs, order=4)


def test_languages_of_held_out_documents(spark, odd):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    network = language_id.train(docs.where("doc_id % 4 <> 0"), sample=60, steps=150)
    held = docs.where("doc_id % 4 = 0 and n_chars > 100").select("doc_id", "lang")
    right = language_id.identify(docs, network).join(held, "doc_id").selectExpr("avg(cast(lang = lang_pred as double))").first()[0]
    assert right > 0.95
    rows = {r.doc_id: r for r in language_id.identify(odd, network).collect()}
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows.values())
    assert [i for i, r in rows.items() if r.lang_pred == "und"] == [i for i, t in enumerate(ODD) if not any(map(str.isalpha, t or ""))]
    assert language_id.train(docs.where("false")) is None
    assert {r.lang_pred for r in language_id.identify(odd, None).collect()} == {"und"}


def test_gradients_match_finite_differences():
    network = language_id.Network(["a", "b", "c"], hidden=3)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    codes, labels = np.array([[5, 6, 7, 256], [6, 5, 256, 256]]), np.array([0, 2])
    _, grads = network.gradients(codes, labels)
    for name, at in (("Xf", (5, 1)), ("Uf", (1, 2)), ("Cb", (0, 1)), ("Xb", (6, 7)), ("W", (4, 1))):
        w, ends = network.weights[name], []
        for change in (0.02, -0.04):
            w[at] += change
            ends.append(network.gradients(codes, labels)[0])
        w[at] += 0.02
        assert grads[name][at] == pytest.approx((ends[0] - ends[1]) / 0.04, rel=0.05, abs=2e-4)


def test_edited_counts_equal_a_new_count():
    encode = packing.encoder(packing.default_ranks())
    count = lambda text: len(encode(text))
    rng = np.random.default_rng(4)
    bits = ["a", " ", "  ", "\n", " ", "word ", " next", "é", "'s", "12", "\n\n x", "." * 9, "long text to insert " * 40]
    text = "It's a plain text, with words and numbers 1234. " * 60
    tree = token_counts.TokenTree(text, count)
    for _ in range(300):
        start = int(rng.integers(0, len(text) + 1))
        end = min(len(text), start + int(rng.choice([0, 1, 3, 700])))
        new = bits[rng.integers(0, len(bits))]
        text = text[:start] + new + text[end:]
        tree.edit(start, end, new)
        assert tree.text == text and tree.n_tokens == count(text)


def test_an_edit_of_a_text_without_spaces_encodes_little():
    encode = packing.encoder(packing.default_ranks())
    text = "水流过山谷，鸟在树上唱歌。" * 1500  # made up: water, valley, birds
    tree = token_counts.TokenTree(text, lambda part: len(encode(part)))
    assert tree.n_tokens == len(encode(text))
    tree.encoded_chars = 0
    tree.edit(9000, 9002, "雨")
    assert tree.n_tokens == len(encode(text[:9000] + "雨" + text[9002:])) and tree.encoded_chars < 1500


def test_edits_of_a_table(spark, odd):
    edits = spark.createDataFrame([(4, 1, 0, 3, "Two"), (4, 2, 99, 99, " four"), (0, 1, None, None, "new"), (77, 1, 0, 0, "x"), (3, 1, 0, 9, None)],
                                  "doc_id long, step int, start long, end long, replacement string")
    rows = {r.doc_id: r for r in token_counts.count_edited(odd, edits).collect()}
    encode = packing.encoder(packing.default_ranks())
    now = {i: t or "" for i, t in enumerate(ODD)} | {4: "Two two three four", 0: "new", 3: ""}
    assert {i: (r.n_tokens, r.n_chars) for i, r in rows.items()} == {i: (len(encode(t)), len(t)) for i, t in now.items()}


def test_empty_tables(odd):
    none = odd.where("false")
    assert quality.quality_rules(none).count() == packing.pack(none).count() == sharding.shard(none).count() == 0
    assert jaccard.similar_groups(none).count() == 0
    assert language_model.score(none, language_model.train(none)).count() == 0
