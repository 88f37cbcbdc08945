"""Corpus operators against brute force on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe, hosts, language, mixing, near_duplicates, nearest, pii, quality, sharding, token_tree

SCHEMA = "doc_id long, text string, source string, lang string, n_words string"
ODD = [None, "", " \n\t ", "a b", "A  b", "x" * 5000, "é ß İ <|endoftext|> 1²", "same line\nsame line\nother", "one two three " * 60]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    bases = [[rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(rng.randint(20, 90))] for _ in range(12)]
    out = list(ODD)
    for _ in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The column n_words clashes with a measure's name."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "en", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures(docs, texts):
    for row in quality.judge(docs).collect():
        text, words = texts[row.doc_id] or "", words_of(texts[row.doc_id])
        seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_windows_with_like_hashes_are_no_repeat(spark):
    """The hashes of "a b x632604" and "a b x769929" share their upper 40 bits."""
    row = quality.with_measures(spark.createDataFrame([("a b x632604 c a b x769929 d e f d e f",)], "text string")).first()
    assert row.n_repeat_words == 6


def test_kept_rows_agree_with_verdicts(docs):
    kept = {r.doc_id for r in quality.judge(docs).filter("kept").collect()}
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == kept


@pytest.mark.parametrize("words,percent,block", [(4, 85, 500), (3, 60, 7)])
def test_near_duplicate_groups(docs, texts, monkeypatch, words, percent, block):
    """Blocks of 7 sets are smaller than the groups, which links across blocks must join."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    sets = []
    for t in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()})
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.components(docs, words=words, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_keeping_the_first_copy(spark):
    """Equal ids do not make different texts copies; the columns clash with names that joins could use."""
    long = "one two three four five six seven eight nine ten"
    rows = [(3, long), (1, long), (1, long), (1, "quite another text"), (2, "QUITE another text"), (None, long), (4, None), (5, " "), (4, None)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, copy string, _first string")
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, [(r.doc_id, r.text) for r in kept.collect()])) == sorted(
        map(str, [(1, long), (1, "quite another text"), (None, long), (4, None), (5, " ")]))


def test_tokens_equal_the_library(docs, texts):
    vocabulary = bpe.read_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_every_character_has_the_librarys_tokens():
    """Alone, between letters and before a combining mark, where Unicode's rules for letters apply."""
    automaton = bpe.compiled(bpe.read_vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for form in ("{}", "a{}B", "{}\u0301"):
        texts = [form.format(chr(c)) for c in (*range(0x3100), *range(0xA000, 0xAC00), *range(0x1E000, 0x20000))]
        for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(automaton.encode(text), "<i4").tolist() == expected.ids, ascii(text)


def test_texts_share_the_reading_of_words(monkeypatch):
    """A word is read once for many texts, whatever its capitals and the signs around it."""
    automaton = bpe.compiled(bpe.read_vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    read, paths = [], automaton.paths
    monkeypatch.setattr(automaton, "paths", lambda pieces: paths(read.extend(pieces) or pieces))
    texts = ["Ontherea, ontherea. ONTHEREA", None, "", "(ontherea) onthereb onther Éontherea", " \u3000Σας ΣΑΣ\x1conther\xa0é",
             "<|ENDOFTEXT|> onther<|endoftext|>\u0301ontherea<|startoftext|>", "ЙОНТ йонт и\u0306онт 'll it's"]
    ids = automaton.encode_all(pa.array(["left out", *texts])[1:]).to_pylist()
    assert ids == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert read.count(b"ontherea") == 1 and read == sorted(set(read))


def test_automaton_takes_the_left_one_of_equal_merges():
    a, aa, aaaa = range(3)
    arcs = bpe.Arcs(3, [(a, a, aa), (aa, aa, aaaa)])
    allowed = {(x, y) for x in range(3) for y in range(3) if arcs.allow(x, y)}
    assert allowed == {(aa, a), (aaaa, a), (aaaa, aa), (aaaa, aaaa)}
    with pytest.raises(ValueError):
        bpe.Arcs(4, [(a, a, 1), (a, a, 2)])


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    total = sum(len(words_of(t)) for t in texts)
    assert abs(sum(r.taken for r in rows) - total) <= 4
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()), key=str)
    assert mixing.apply_mix(docs).columns == docs.columns


def test_mix_follows_training_order(docs):
    """Places count all uses by the moment at which the curriculum wants them."""
    moments = sorted(r.position for r in mixing.uses(docs).collect() if r.use is not None)
    rows = mixing.mix(docs).collect()
    assert all((r.place is None) == (r.taken == 0) for r in rows)
    assert all(moments[r.place - 1] == r.position for r in rows if r.place)
    assert len({r.place for r in rows if r.place}) == sum(r.taken > 0 for r in rows)


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.shard(docs, 4).collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 8
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= max(r["size"] for r in rows) + 0.02 * sum(sizes.values()) / 4
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_personal_data():
    # Made-up addresses and numbers.
    text = "mail a.b@c.example.org or +1 (555) 010-0199, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25"
    found = {(k, text[s:e]) for k, s, e in pii.pattern_spans(text)}
    assert found == {(0, "a.b@c.example.org"), (3, "+1 (555) 010-0199"), (2, "4111 1111 1111 1111"), (1, "10.0.0.25")}
    assert pii.reconcile([(1.0, (0, 0, 5)), (3.0, (1, 4, 9)), (1.5, (2, 9, 12)), (9.0, (3, 20, 30))], [(0, 25, 26)]) == [(1, 4, 9), (2, 9, 12)]


def test_loose_addresses_are_masked_whole(spark):
    # Made-up addresses: a long local part, and a long domain after the window of an earlier digit.
    texts = ["For questions please write to christopher.jones @ example.com before the end of the month, or ask at the desk.",
             "Room 7 is open on all weekdays for every visitor of the house; write to anna @ international-conference-centre.example.com for a place"]
    addresses = ["christopher.jones @ example.com", "anna @ international-conference-centre.example.com"]
    rows = pii.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.replace(a, "[email]") for t, a in zip(texts, addresses)]


def test_host_scores_settle(spark):
    """A chain longer than the rounds between two looks, and a pair between which scores swing."""
    edges = [(f"h{k}", f"h{k + 1}", 1.0) for k in range(11)] + [("a", "b", 1.0), ("b", "a", 1.0)]
    got = {r.host: (r.trust, r.distrust) for r in hosts.propagate(
        spark.createDataFrame(edges, "source string, target string, weight double"),
        spark.createDataFrame([("h0", 1.0, 0.0), ("a", 1.0, 0.0), ("b", 0.0, 1.0)], "host string, trust double, distrust double")).collect()}
    first = 0.15 / (1 - 0.85 ** 2)
    want = {f"h{k}": (0.15 * 0.85 ** k, 0.0) for k in range(12)} | {"a": (first, 0.85 * first), "b": (0.85 * first, first)}
    assert got.keys() == want.keys() and all(got[h] == pytest.approx(want[h], rel=1e-5) for h in want)


def test_page_verdicts(spark):
    """Made-up pages: rules by host and path, then scores of a plain PageRank over the same links."""
    rules = [("allow", "org/"), ("block", "a.org/x"), ("block", "bad.com/")]
    links = '<a href="http://Bad.com/1"> <img src=//good.net/i.png>'
    rows = [("https://A.org/xy?q", None), ("http://b.a.org/", links), ("http://bad.com/#f", None), ("http://spam.net/p", '<a href=http://bad.com/>'),
            ("http://good.net", ""), ("no url", None), (None, None), ("http://spam.net/p", '<a href=http://bad.com/>')]
    pages = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], "page_id long, url string, html string, Rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge(pages.drop("Rule"), rules).collect()}

    edges, names = Counter(), {"a.org", "b.a.org", "bad.com", "spam.net", "good.net"}
    edges.update([("b.a.org", "bad.com"), ("b.a.org", "good.net"), ("spam.net", "bad.com"), ("spam.net", "bad.com")])
    for name in [n.split(".", k)[k] for n in names for k in range(n.count("."))]:
        names.add(name)
    for name in {n for n in names if "." in n}:
        edges.update([(name, name.split(".", 1)[1]), (name.split(".", 1)[1], name)])
    seeds = {"a.org": (0, 1), "b.a.org": (1, 0), "bad.com": (0, 1)}
    out, into = Counter(), Counter()
    for (a, b), n in edges.items():
        out[a] += n
        into[b] += n
    score = {}
    for _ in range(300):
        fresh = {h: [0.15 * s for s in v] for h, v in seeds.items()}
        for (a, b), n in edges.items():
            fresh.setdefault(b, [0, 0])[0] += 0.85 * score.get(a, (0, 0))[0] * n / out[a]
            fresh.setdefault(a, [0, 0])[1] += 0.85 * score.get(b, (0, 0))[1] * n / into[b]
        score = fresh
    judged = lambda h: "block" if score[h][1] > 2 * score[h][0] else "allow"
    assert got == {0: ("a.org", "/xy", "a.org/x", "block"), 1: ("b.a.org", "/", "org/", "allow"), 2: ("bad.com", "/", "bad.com/", "block"),
                   3: ("spam.net", "/p", None, judged("spam.net")), 4: ("good.net", "", None, judged("good.net")),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("spam.net", "/p", None, judged("spam.net"))}


def test_nearest(spark):
    rng = random.Random(5)
    vectors = {i: [rng.randint(-5, 5) / 4 for _ in range(6)] for i in range(300)}
    rows = [(i, v) for i, v in vectors.items()] + [(900, None), (901, [None, 1.0]), (902, [float("nan")])]
    got = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), nearest.F.col("vec_id") % 100 == 0, k=7)
    for q in (0, 100, 200):
        scores = sorted((-sum(int(1024 * a) * int(1024 * b) for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        assert [(r.vec_id, r.score) for r in got.filter(f"query_id = {q}").orderBy("rank").collect()] == [(i, -s) for s, i in scores[:7]]


def test_repeated_rows_are_found(spark):
    rows = [(100, [2.0]), (100, [2.0]), (1, [3.0]), (2, [1.0]), (2, [1.0]), (3, [0.5])]
    got = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), nearest.F.col("vec_id") == 100, k=4)
    assert [(r.query_id, r["rank"], r.vec_id) for r in got.orderBy("rank").collect()] == [(100, 1, 1), (100, 2, 100), (100, 3, 2), (100, 4, 2)]


def test_language_without_labels_is_undetermined(docs):
    rows = language.identify(docs, {}).select("language.*").distinct().collect()
    assert [tuple(r) for r in rows] == [("und", 0.0)]


def test_edits_keep_counts_right():
    count = token_tree.counter(0, bpe.read_vocabulary("byte_bpe_50k.tiktoken"))
    rng, parts = random.Random(1), ["a", "bc", " ", "  ", "\n", "1", "!", "'s", "é", "\x1c", " the"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=40))
        pieces = [text[:0], *re.split(r"(?<=\S)(?=[ \n])", text)] if "\x1c" not in text else [text]
        tree = token_tree.TokenTree([(p, count(p)) for p in pieces], count)
        for _ in range(3):
            start = rng.randint(0, len(text))
            end, new = min(len(text), start + rng.randint(0, 6)), "".join(rng.choices(parts, k=2))
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert tree.tokens == count(text)


def test_empty_table(docs):
    none = docs.limit(0)
    for result in (quality.judge(none), sharding.shard(none, 4), mixing.mix(none), near_duplicates.components(none), pii.find(none)):
        assert result.count() == 0
