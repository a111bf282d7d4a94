"""Operators on texts against plain statements of what they compute.

All texts are made up for the tests.
"""

import itertools
import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changeviews.llm import contamination, html_text, jobs, language, maxent, near_copies, quality, words

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "se") for b in ("", "ra", "né", "po", "shi")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows, extra="doc_id bigint, text string"):
    return spark.createDataFrame(rows, extra)


def test_words_are_runs_between_ascii_spaces():
    texts = ["", "A b c\x0bD", None, "  x ", "a\x00", "a", "é" * 5000 + " A"]
    (run,) = words.runs(pa.array(texts))
    found = words.split(run, words.LOWER)
    expected = [(t or "").encode().lower().split() for t in texts]
    assert found.counts.tolist() == [len(x) for x in expected]
    names = {}
    for value, word in zip(found.hashes.tolist(), sum(expected, []), strict=True):
        assert names.setdefault(value, word) == word
    assert len(names) == len(set(sum(expected, [])))


def _groups(docs, size=4, percent=85):
    sets = {}
    for key, text in docs:
        found = (text or "").encode().lower().split()
        sets[key] = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    label = {key: key for key in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {key: (len(sets[key]), label[key]) for key in sets}


@pytest.mark.parametrize("star", [2, near_copies.STAR])
def test_near_copies_equal_all_pairs(spark, monkeypatch, star):
    monkeypatch.setattr(near_copies, "STAR", star)
    rng = random.Random(1)
    docs = [(1, None), (2, ""), (3, "one two"), (4, "ONE two"), (5, "one two three")]
    for base in range(6):
        text = sentence(rng, 80).split()
        for _ in range(9):
            copy = text[:]
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(80)] = f"edit{rng.random()}"
            docs.append((len(docs) + 1, " ".join(copy[: rng.choice([80, 80, 74])])))
    frame = table(spark, docs).withColumn("component_id", F.lit("clash")).repartition(3)
    found = {r[0]: (r[1], r[2]) for r in near_copies.near_copy_groups(frame).collect()}
    assert found == _groups(docs)
    assert near_copies.near_copy_groups(frame.limit(0)).count() == 0


def test_only_texts_that_may_be_similar_are_compared(spark, monkeypatch):
    rng = random.Random(21)
    common = sentence(rng, 40)
    whole = [sentence(rng, 300) for _ in range(60)]
    rows = [(k, f"{common} {text}") for k, text in enumerate(whole)] + [(100, f"{common} {whole[3]} end")]
    asked, left = [], []
    possible = near_copies._possible

    def noted(pairs, *args):
        found = possible(pairs, *args)
        asked.extend(pairs.collect())
        left.extend(tuple(sorted(pair)) for pair in found.collect())
        return found

    monkeypatch.setattr(near_copies, "_possible", noted)
    # No shingle counts as common, so those of the common passage enter the lists too.
    monkeypatch.setattr(near_copies, "_frequencies", lambda *_: np.zeros(near_copies.COUNTERS, np.int64))
    found = near_copies.near_copy_groups(table(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k for k in range(60)} | {100: 3}
    assert len(asked) > 20 and set(left) == {(3, 100)}


def test_pairs_that_meet_in_many_lists_are_found_once(spark, monkeypatch):
    base = [f"word{k}" for k in range(200)]
    docs = []
    for k in range(12):
        copy = base[:]
        for place in (k, 60 + 5 * k, 190 - 4 * k)[: 1 if k > 9 else 3]:
            copy[place] = f"edit{k}"
        docs.append((k, " ".join(copy)))
    counts = []
    pairs_left = near_copies._pairs_left

    def noted(lists, percent):
        with monkeypatch.context() as patch:
            patch.setattr(type(lists), "distinct", lambda self: self)
            found = pairs_left(lists, percent)
        pairs = [tuple(pair) for pair in found.collect()]
        counts.append((len(pairs), len(set(pairs))))
        return found

    monkeypatch.setattr(near_copies, "_pairs_left", noted)
    found = near_copies.near_copy_groups(table(spark, docs)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == _groups(docs)
    ((rows, pairs),) = counts
    assert rows == pairs > 20


def test_sketches_never_hide_a_shared_shingle():
    rng = np.random.default_rng(22)
    for n in (1, 20, 500, 40_000, 1_500_000):
        both = rng.integers(0, 1 << 63, n, np.uint64) << np.uint64(1)
        one, other = (np.unique(np.concatenate([both, rng.integers(0, 1 << 63, k, np.uint64)])) for k in (n // 5, n // 2))
        most = near_copies._may_share(near_copies._sketch(one), near_copies._sketch(other))
        assert most is None if n > 1_000_000 else most >= len(np.intersect1d(one, other))


def test_short_texts_are_equal_whatever_stands_next_to_them(spark):
    docs = [(1, "that it."), (2, "one two three four five"), (3, "that it."), (4, "six"), (5, "That  it."), (6, "it. that"), (7, "that")]
    found = near_copies.near_copy_groups(table(spark, docs).coalesce(1)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == _groups(docs)
    apart = near_copies.near_copy_groups(table(spark, docs[:3]).repartition(3, "doc_id"), size=5).collect()
    assert {r[0]: r[2] for r in apart} == {1: 1, 2: 2, 3: 1}
    (alone,) = words.runs(pa.array(["that it."]))
    (among,) = words.runs(pa.array(["x", "that it.", "y z"]))
    assert near_copies._sets(alone, 5)[0].tolist() == near_copies._sets(among, 5)[1].tolist()


def test_rule_statistics_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", "a a a a", "x\n\n x\nx\nx", "é# <b>|$ %&*", *(sentence(rng, n) for n in (3, 60, 200))]
    texts.append("\n".join([sentence(rng, 9)] * 8))
    rows = table(spark, list(enumerate(texts))).select("doc_id", quality.rule_statistics(F.col("text")).alias("s")).collect()
    for key, s in rows:
        text = texts[key] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        three = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        often = Counter(three)
        covered = {k + j for k, x in enumerate(three) if often[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(s)[:5] == expected, key


def test_unusual_documents_are_rejected_and_good_ones_kept(spark):
    rng = random.Random(3)
    good = [(k, sentence(rng, rng.randrange(60, 200))) for k in range(120)]
    bad = [(k, sentence(rng, 90).replace(" ", "### ")) for k in range(120, 140)]
    docs = table(spark, good + bad).select("doc_id", quality.rule_statistics(F.col("text")).alias("s"))
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(0, 140, 2)], "doc_id bigint, quality int")
    judge = quality.fit_judge(docs, labels)
    kept = {r[0] for r in docs.where(judge.keeps(F.col("s"))).collect()}
    assert kept == {k for k, _ in good}
    in_one_step = table(spark, good + bad + [(900, None), (901, "")]).where(judge.keeps_texts(F.col("text")))
    assert {r[0] for r in in_one_step.collect()} == kept
    unlabelled = quality.fit_judge(docs, labels.limit(0))
    assert docs.where(unlabelled.keeps(F.col("s"))).count() == 140


def test_item_matches_equal_a_plain_search(spark):
    rng = random.Random(4)
    items = [(str(k), sentence(rng, n)) for k, n in enumerate((13, 20, 40, 5, 1, 0))] + [("n", None), ("0b", sentence(rng, 15))]
    docs = [(1, None), (2, ""), (3, items[3][1].replace("k", "K") + "!"), (4, " ".join(t or "" for _, t in items))]
    docs += [(k, f"{sentence(rng, 30)} {items[k % 3][1][: 20 * k]}, {sentence(rng, 30)}") for k in range(5, 15)]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    found = table(spark, docs).select("doc_id", "text", contamination.item_matches(F.col("text"), table(spark, items, "item_id string, text string")).alias("m"))
    for key, text, m in found.collect():
        own, hit, names = split(text), set(), set()
        for name, item in items:
            item = split(item)
            size = min(13, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(name)
        assert (m["n_words"], m["n_hit"], m["n_items"]) == (len(own), len(hit), len(names)), key
    cleaned = found.select("m", contamination.without_spans(F.col("text"), F.col("m")).alias("rest")).collect()
    assert all(len(split(r["rest"])) == r["m"]["n_words"] - r["m"]["n_hit"] for r in cleaned if r["rest"] is not None)


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(5)
    names = {"xa": ["the", "with", "house", "thing", "and"], "xb": ["der", "nicht", "haus", "schön", "und"], "xc": ["дом", "и", "мир", "вода"]}
    rows = [(k, " ".join(rng.choices(names[lang], k=30)), lang) for k, lang in enumerate(list(names) * 30)]
    model = language.learn_languages(table(spark, [*rows[:60], (99, None, "xa"), (98, "x", None)], "doc_id bigint, text string, lang string"))
    odd = [(100, None, "und"), (101, "12 !? 。", "und"), (102, "мир", "xc"), (103, "the house and the thing and the house " * 3 + "und das haus nicht schön", "xa")]
    got = table(spark, rows[60:] + odd, "doc_id bigint, text string, lang string").select("doc_id", "lang", language.identify(F.col("text"), model).alias("p"))
    found = {r["doc_id"]: r for r in got.collect()}
    assert all(r["lang"] == r["p"]["lang"] for r in found.values())
    assert [s["lang"] for s in found[103]["p"]["spans"]] == ["xa", "xb"]


def test_more_languages_than_a_byte_can_number():
    texts = [f"{(a + b) * 6} {(a + b) * 5}" for a, b in itertools.combinations("abcdefghijklmnopqrstuvwxyz", 2)]
    scores = np.zeros((len(texts), language.BUCKETS), np.int64)
    for k, text in enumerate(texts):
        np.add.at(scores[k], language._sequences(np.frombuffer(text.encode(), np.uint8)), 1)
    scripts = np.zeros((len(texts), language.SCRIPTS), np.int64)
    scripts[:, 1] = 1
    (run,) = words.runs(pa.array(texts))
    _, path = language.LanguageModel([str(k) for k in range(len(texts))], scores, scripts).label(run)
    assert path.tolist() == [k for k in range(len(texts)) for _ in range(2)]


def test_word_scores_equal_smoothed_counts(spark, monkeypatch):
    monkeypatch.setattr(maxent, "BROADCAST_WORDS", 10)  # so that some counts are joined
    rng = random.Random(6)
    docs = [(k, sentence(rng, 40)) for k in range(60)] + [(60, None), (60, ""), (61, "never Seen")]
    training = table(spark, docs[:60])
    counts = maxent.count_words(training)
    vocabulary = maxent.Vocabulary.of(counts)
    model = maxent.train(training, vocabulary)
    seen = Counter(x for _, t in docs[:60] for x in [*t.encode().lower().split(), b"\n"])
    base = math.log10(sum(seen.values()) + len(seen) + 1)
    rows = maxent.score(table(spark, docs), counts, vocabulary, model).collect()
    assert len(rows) == len(docs)
    text = dict(docs)
    for key, lm in rows:
        own = [*(text[key] or "").encode().lower().split(), b"\n"]
        assert lm["n_tokens"] == len(own) and lm["n_known"] == sum(x in seen for x in own)
        assert math.isclose(lm["base_score"], sum(math.log10(seen[x] + 1) - base for x in own), abs_tol=1e-6)
        assert lm["score"] < 0


def test_rare_words_are_told_apart_by_the_two_words_before(spark):
    rng = random.Random(10)
    names = [f"w{k}" for k in range(600)]
    pairs = {(a, b): rng.choice(names) for a in "abcdefgh" for b in "abcdefgh"}

    def text():
        return " ".join(f"{a} {b} {pairs[a, b]} {rng.choice(names)}" for a, b in rng.choices(list(pairs), k=50))

    training = table(spark, [(k, text()) for k in range(800)]).coalesce(2)
    counts = maxent.count_words(training)
    vocabulary = maxent.Vocabulary.of(counts)
    model = maxent.train(training, vocabulary)
    right = [(k, f"{a} {b} {name}") for k, ((a, b), name) in enumerate(pairs.items())]
    wrong = [(k, f"{a} {b} {pairs[b, a]}") for k, (a, b) in enumerate(pairs) if pairs[b, a] != pairs[a, b]]
    good, bad = (dict(maxent.score(table(spark, rows), counts, vocabulary, model).select("doc_id", "lm.score").collect()) for rows in (right, wrong))
    assert sum(good[k] > bad[k] + 0.5 for k in bad) > 0.9 * len(bad)


def test_a_vocabulary_travels_once_and_only_as_counts(spark):
    tokens = np.unique(np.random.default_rng(23).integers(0, 1 << 63, 50_000, np.uint64))
    counts = np.arange(len(tokens), 0, -1)
    known = maxent.Vocabulary(tokens, counts, np.arange(len(tokens)), int(counts.sum()), len(tokens))
    sent = pickle.dumps(known)
    assert len(sent) < 24 * len(tokens)
    back = pickle.loads(sent)
    for one, other in zip(known.paths(tokens, known.look_up(tokens)[0]), back.paths(tokens, back.look_up(tokens)[0]), strict=True):
        assert np.array_equal(one, other)
    assert known.shared(spark.sparkContext) is known.shared(spark.sparkContext)


def test_every_word_has_a_class_of_its_own_before_those_of_unlisted_words():
    counts = np.sort(np.random.default_rng(11).zipf(1.3, 5000).clip(1, 10**6))[::-1].astype(np.int64)
    names = np.sort(words.mix(np.arange(5000, dtype=np.uint64)))
    vocabulary = maxent.Vocabulary(names, counts, np.arange(5000), int(counts.sum()) + 900, 5900)
    below = [maxent.BITS * (vocabulary.levels - int(d)) for d in vocabulary.depths]
    ranges = [(int(c) >> b << b, ((int(c) >> b) + 1) << b) for c, b in zip(vocabulary.codes, below, strict=True)]
    assert all(high <= low for (_, high), (low, _) in itertools.pairwise(ranges))
    tail = vocabulary.tail_classes(np.array([0, 2**64 - 1], np.uint64))
    assert ranges[-1][1] <= vocabulary.tail * maxent.WIDTH and vocabulary.tail == tail[0] < tail[1] < maxent.WIDTH ** (vocabulary.levels - 1)


def test_main_text_in_layouts_not_seen_before(spark):
    rng = np.random.default_rng(7)
    texts = random.Random(7)
    pages = []
    for k in range(60):
        story = "".join(f"<p>{sentence(texts, 25)}.</p>" for _ in range(6))
        pages.append((k, f"<nav><a href=/>{sentence(texts, 2)}</a></nav><article><h1>{sentence(texts, 4)}</h1>{story}</article><footer>{sentence(texts, 5)}</footer>"))
    field = html_text.learn_field(table(spark, pages, "page_id bigint, html string"))
    right = total = 0
    for _ in range(40):
        page = html_text.blocks(html_text._layout([sentence(texts, 25) + "." for _ in range(6)], [sentence(texts, 3) for _ in range(6)], rng))
        truth = [b.text.startswith("\x01") for b in page]
        right += sum(a == b for a, b in zip(truth, field.main_blocks(html_text.Features().of(page)), strict=True))
        total += len(page)
    assert right > 0.95 * total
    odd = [(1, None), (2, ""), (3, "<"), (4, "<article><p>A &amp;\n b<br>c<b>d</b>.</p><script>'</p>'</script><!-- x -->"), (5, '<a href="x')]
    got = table(spark, odd, "page_id bigint, html string").select("page_id", html_text.main_text(F.col("html"), field)).collect()
    assert {k: t for k, t in got} == {1: "", 2: "", 3: "", 4: "A & b cd.", 5: ""}


def test_pages_that_cannot_train_a_field_are_an_error_unless_one_is_given(spark, tmp_path):
    rng = random.Random(9)
    stories = [[sentence(rng, 25) + "." for _ in range(6)] for _ in range(60)]
    bare = [(k, "u", f"<article>{''.join(f'<p>{text}</p>' for text in story)}</article>") for k, story in enumerate(stories)]
    full = [(k, f"<nav><a href=/>{sentence(rng, 2)}</a></nav>{page}<footer>{sentence(rng, 5)}</footer>") for k, _, page in bare]
    table(spark, bare, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    with pytest.raises(ValueError, match="article"):
        jobs.page_texts(spark, str(tmp_path))
    marked = table(spark, full, "page_id bigint, html string")
    found = jobs.page_texts(spark, str(tmp_path), html_text.learn_field(marked)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {k: " ".join(story) for k, story in enumerate(stories)}
    mixed = table(spark, [(k, page) for k, _, page in bare] + full[:1], "page_id bigint, html string")
    assert html_text.learn_field(mixed, sample=1).weights.any()
    assert not html_text.learn_field(marked.limit(0)).weights.any()


def test_words_before_tell_more_than_counts(spark, data_dir):
    scored = jobs.document_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    base, model = scored.selectExpr("sum(base_score)", "sum(score)").first()
    assert model > base


def test_model_steps_equal_plain_indexing():
    """Rows of weights are moved whole and softmax runs along columns; the numbers stay those of the plain statement."""
    draw = np.random.default_rng(5)
    table = draw.normal(size=(50, maxent.WIDTH)).astype(np.float32)
    places, values = np.array([3, 0, 49, 17]), draw.normal(size=(4, maxent.WIDTH)).astype(np.float32)
    expected = table.copy()
    expected[places] = values
    maxent._put(table, places, values)
    assert (table == expected).all()
    target = draw.integers(0, maxent.WIDTH, 50)
    shares = np.exp(table.astype(np.float64))
    shares /= shares.sum(1, keepdims=True)
    logs, slope = maxent._softmax(table.copy(), target, gradient=True)
    assert np.allclose(logs, np.log(shares[np.arange(50), target]), atol=1e-5)
    assert np.allclose(slope, np.eye(maxent.WIDTH)[target] - shares, atol=1e-5)
    assert (maxent._softmax(table.copy(), target, gradient=False)[0] == logs).all()
