"""Sharding, mixing, token stores, conversations and the whole pipeline on small made-up tables."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changeviews.llm import chat, jobs, mixing, sharding, token_store, words
from changeviews.llm.components import connected_components


def test_shards_have_equal_sizes_and_gapless_slots(spark):
    rng = random.Random(1)
    rows = [(k, rng.randrange(1, 50), "hot" if k % 3 == 0 else str(k), None) for k in range(3000)] + [(None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, size int, text string, shard string")
    placed = sharding.shard_by_size(docs, 7, F.col("size"), F.col("text"), F.col("doc_id")).collect()
    assert sorted((r["doc_id"] or -1, r["size"] or -1) for r in placed) == sorted((r[0] or -1, r[1] or -1) for r in rows)
    sizes = [sum(r["size"] or 0 for r in placed if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 100
    for s in range(7):
        slots = sorted(r["slot"] for r in placed if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_size(docs.limit(0), 7, F.col("size"), F.col("text"), F.col("doc_id")).count() == 0
    weightless = sharding.shard_by_size(docs.limit(5), 2, F.lit(None), F.col("text"), F.col("doc_id")).collect()
    assert sorted((r["shard"], r["slot"]) for r in weightless) in ([(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)], [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)])


def test_raking_meets_all_marginals():
    counts = np.random.default_rng(2).integers(50, 150, (3, 4, 2)).astype(float)
    targets = [np.full(n, 1 / n) for n in counts.shape]
    fitted = counts * mixing.rake(counts, targets, most=10)
    for axis, target in enumerate(targets):
        share = fitted.sum(tuple(a for a in range(3) if a != axis)) / fitted.sum()
        assert np.allclose(share, target, atol=1e-4)


def test_skewed_sources_meet_their_targets(spark):
    rng = np.random.default_rng(4)
    sizes = {"hot": 5000, "rare": 3} | {f"s{k}": 40 + 20 * k for k in range(8)}
    rows = [(s, lang, t, int(n * share * rng.integers(50, 150))) for s, n in sizes.items() for lang, share in (("x", 8), ("y", 1)) for t in (0, 1, None)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens bigint")
    stated = {"source": {"hot": 0.2, "rare": 0.01, "s1": 0.79}, "lang": {"x": 0.5, "y": 0.5}}
    for targets in (None, stated):
        rates = {tuple(r[:3]): r["rate"] for r in mixing.sampling_rates(cells, targets=targets).collect()}
        assert max(rates.values()) <= 1
        drawn = sum(rates[r[:3]] * r[3] for r in rows)
        for axis, name in enumerate(("source", "lang", "topic")):
            names = list(dict.fromkeys(r[axis] for r in rows))
            flat = mixing.flattened(np.array([sum(r[3] for r in rows if r[axis] == v) for v in names], float), 0.8)
            wanted = [targets[name].get(v, 0) for v in names] if targets and name in targets else flat
            found = [sum(rates[r[:3]] * r[3] for r in rows if r[axis] == v) / drawn for v in names]
            assert np.allclose(found, wanted, rtol=0.01), name
    with pytest.raises(ValueError, match="targets"):
        mixing.sampling_rates(cells, targets={"source": {"absent": 1}})


def test_mix_draws_rare_sources_more_often(spark):
    rows = [(k, "a b c d", "big" if k % 10 else None, "xx") for k in range(2000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    rates = {r[0]: r[1] for r in mixing.draw_mix(docs).groupBy("source").agg(F.avg(F.col("mix.drawn").cast("int"))).collect()}
    assert rates[None] > rates["big"] > 0
    assert mixing.draw_mix(docs.limit(0)).count() == 0


def test_token_ids_read_back_and_are_found_by_key(spark, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        setting = file.read()
    tokenizer = Tokenizer.from_str(setting)
    docs = {5: " a  b\n c d é  f　 g", 3: None, 2: "", 9: "it's   x 12 3\t4 y ", 8: " x", 10: "é à 日本 語 x", 11: "a\x00b \x00 c", -4: "z " * 3000}
    frame = spark.createDataFrame([*docs.items(), (None, "no key")], "doc_id bigint, text string")
    token_store.write_store(frame, str(tmp_path / "store"), setting, end_id=0)
    expected = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in docs.items()}
    rows = sorted(token_store.read_documents(spark, str(tmp_path / "store")).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in rows] == [None, *sorted(docs)]
    assert all(r["n_tokens"] == len(expected[r["key"]]) for r in rows[1:])
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
    found = {r["key"]: r["ids"] for r in token_store.fetch(spark, str(tmp_path / "store"), [*docs, 4, 777]).collect()}
    assert found == expected


def test_reading_back_needs_an_intact_index():
    keys, lengths = np.array([3, 5, 5, 9], np.int64), np.array([2, 1, 4, 3])
    seeds, slots = token_store.build_index(keys, np.cumsum(lengths) - lengths)
    row = {"shard": 0, "block": 0, "last": 9, "seeds": seeds.tobytes(), "slots": slots.tobytes()}
    starts, found = token_store._offsets(row, keys, lengths)
    assert (starts.tolist(), found.tolist()) == ([0, 2, 3, 7], [2, 1, 4, 3])
    slots["print"][1] += 1
    with pytest.raises(ValueError, match="lacks keys"):
        token_store._offsets({**row, "slots": slots.tobytes()}, keys, lengths)


def test_known_pieces_are_not_encoded_again():
    tokenizer = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(tokenizer):
        pytest.skip("TOKENIZER_DIR names no tokenizer")
    with open(tokenizer, encoding="utf-8") as file:
        encoder = token_store.PieceEncoder(file.read())
    texts = ["one two  three", "", "two one one", "zwei Äpfel two", "one two  three"]
    for text in [*texts, *texts]:
        (run,) = words.runs(pa.array([text]), 1 << 20)
        assert encoder.encode(run)[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) == len(encoder.sizes) == len(np.unique(encoder.known))


def test_minimal_perfect_hash_has_one_slot_for_each_key():
    keys = np.random.default_rng(3).integers(-(2**62), 2**62, 3000)
    seeds, slots = token_store.build_index(keys, np.arange(3000))
    assert len(slots) == 3000 and sorted(slots["place"].tolist()) == list(range(3000))
    assert all(token_store.find(int(key), seeds, slots) == (k, k) for k, key in enumerate(keys))
    assert sum(token_store.find(k, seeds, slots) is not None for k in range(2000)) <= 1


def test_events_fold_into_final_messages_that_read_back(spark):
    log = [
        (1, 0, 0, "message", "user", "draft"), (1, 1, 1, "message", "assistant", "old"), (1, 2, 1, "regenerate", "assistant", "x<|end|>\n"),
        (1, 3, 1, "delta", None, "<|user|> \\l"), (1, 4, 2, "message", "user", "gone"), (1, 5, 2, "remove", None, None),
        (1, 6, 0, "edit", "user", "\\b < é"), (2, 0, 0, "message", "a|>b", None), (None, None, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id int, seq int, message int, kind string, role string, text string")
    back = {r["conv_id"]: r for r in chat.read_back(chat.render(chat.fold_events(events))).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [("user", "\\b < é"), ("assistant", "x<|end|>\n<|user|> \\l")]
    assert back[1]["learned"] == ["x<|end|>\n<|user|> \\l"]
    assert [tuple(t) for t in back[None]["turns"]] == [("", "")]
    assert [tuple(t) for t in back[2]["turns"]] == [("a|>b", "")]
    digests = {r["conv_id"]: r["formatted_chars"] for r in jobs.conversation_digests(events).collect()}
    assert digests == {key: len(row["formatted"]) for key, row in back.items()} and None in digests


def test_components_of_paths_loops_and_repeats(spark):
    edges = [(k, k + 1) for k in range(20)] + [(30, 31), (31, 30), (40, 40), (None, 1)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{k: 0 for k in range(21)}, 30: 30, 31: 30}


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(80)) for _ in range(60)]
    item = " ".join(word() for _ in range(20))
    rows = [(k, t, "en", "s", 1) for k, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "s", 1), (101, texts[1] + " " + item, None, "s", 1), (102, "short", "en", None, None), (103, None, None, None, None)]
    own = {"s": "mine", "m": "yours", "mix": "theirs", "doc": "ours", "row_number": "last"}  # named like what stages compute
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, shard int")
    docs.withColumns({c: F.lit(v) for c, v in own.items()}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(k, 1) for k in range(30)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in docs.collect()} == set(range(60))
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"shard", "slot"} <= set(placed.columns) and placed.count() <= 60
    assert [r.asDict() for r in placed.select(*own).distinct().collect()] == [own]


def test_copies_are_dropped_by_row_whatever_their_ids(spark, tmp_path):
    import corpus_pipeline

    a, b, c, d = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(1, a), (1, a), (2, b), (2, a), (None, c), (None, c), (3, d), (None, d), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (None, c), (3, d), (4, None), (4, None)])
