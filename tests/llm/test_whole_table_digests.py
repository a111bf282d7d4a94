"""Manifests, token counts and vector codes against plain Python over whole small tables."""

import os
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from changeviews.llm import jobs, merkle, token_counts, vector_codes
from pyspark.sql import functions as F


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root of a list of digests, and each leaf's (left, right) siblings from the leaf up."""
    nodes, members, paths = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [_h(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], paths


def _row_digest(row, text):
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return _h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _proofs(docs):
    trees = {}
    for row in sorted(docs, key=lambda r: r["doc_id"]):
        trees.setdefault(row["source"], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = {name: _tree([_row_digest(r, r["text"]) for r in trees[name]]) for name in names}
    root, above = _tree([grown[name][0] for name in names])
    found = {}
    for name, upper in zip(names, above, strict=True):
        for row, path in zip(trees[name], grown[name][1], strict=True):
            text, steps = row["text"], path + upper
            if text is not None and crc32(str(row["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = _row_digest(row, text)
            for left, right in steps:
                node = _h(left, node, right)
            proof = _h(*[side for step in steps for side in step])
            found[row["doc_id"]] = (_row_digest(row, row["text"]), grown[name][0], root, proof, node, node == root)
    return found


def _documents(spark, path, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")


def test_proofs_equal_plain_trees(spark, tmp_path):
    rng = random.Random(5)
    sizes = {"hot": 2300, "é": 730, None: 729, "": 4, "one": 1, "=": 3, "ten": 10}
    rows = [
        (None, rng.choice([None, "", "a\nb", f"text {k}\n", "x" * 50]), rng.choice([None, "xx"]), source, rng.choice([None, k]))
        for source, n in sizes.items() for k in range(n)
    ]
    ids = rng.sample(range(-9000, 9000), len(rows))
    _documents(spark, tmp_path, [(i, *row[1:]) for i, row in zip(ids, rows, strict=True)])
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.document_proofs(spark, str(tmp_path)).collect()}
    assert got == _proofs([r.asDict() for r in spark.read.parquet(f"{tmp_path}/documents.parquet").collect()])
    assert {r[-1] for r in got.values()} == {True, False}


def test_proofs_of_chosen_rows_and_repeated_rows(spark):
    rows = spark.range(2000).select((F.col("id") % 5).alias("doc_id"), F.lit("s").alias("tree"), F.lit(None).cast("int").alias("pos"))
    manifest = merkle.build(rows, F.col("tree"), ["doc_id"], merkle.row_digest(F.col("doc_id"), F.col("pos")))
    chosen = merkle.prove(manifest, manifest.leaves.where("pos in (0, 777, 1999)"))
    found = chosen.select("doc_id", "tree", "pos", merkle.folded(F.col("proof.leaf"), F.col("proof.steps")).alias("root")).collect()
    assert sorted(map(tuple, found)) == [(k, "s", None, manifest.root) for k in (0, 1, 4)]
    empty = merkle.build(rows.limit(0), F.col("tree"), ["doc_id"], F.lit("x"))
    assert empty.root is None and merkle.prove(empty).count() == 0


ODD_TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b   c", "a\n b\n\nc \n", "▁ x▁  ▁▁y", "\t x\r\n", "<s> </s><unk> <0x0A>", "\x00 a\x00",
    "ﬁ Ａ é é 　  x", "слово с словом", "字字 字", "🙂 🙂🙂", "x" * 3000, "word " * 2000, "a▁", "▁",
]


@pytest.mark.parametrize("frequent", [0, 7, token_counts.FREQUENT])
def test_token_counts_equal_whole_encodings(spark, monkeypatch, frequent):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    rng = random.Random(3)
    letters = ["a", "b", " ", "  ", "\n", "▁", "é", "the", "ing", ".", "1"]
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(300)]
    rows = [(k, None, text) for k, text in enumerate(texts)] + [(None, None, "a b"), (5, None, "other text"), (5, None, "other text")]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.createDataFrame(rows, "doc_id bigint, number int, text string")
    counted = token_counts.count_tokens(docs, model).select("doc_id", "number", "count.*").collect()
    tokenizer = token_counts._processor(model)
    plain = [(k, None, len((t or "").encode()), len(tokenizer.encode(t or ""))) for k, _, t in rows]
    assert sorted(map(str, map(tuple, counted))) == sorted(map(str, plain))
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def _codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry, in plain integers."""
    kept = {k: [int(np.floor(float(x) * 4096)) for x in v] for k, v in sorted(vectors.items())}
    width = len(next(iter(kept.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in kept.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(near(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i], strict=True)] if i in groups else e for i, e in enumerate(book)]
    found = {k: [near(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    codes = {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}
    return codes, sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_vector_codes_equal_plain_codebooks(spark, tmp_path):
    rng = np.random.default_rng(8)
    points = rng.choice([-0.3, 0.0, 0.25], (400, 16)) + rng.normal(0, 0.02, (400, 16)) * (rng.random((400, 1)) < 0.7)
    vectors = {int(k): v.astype(np.float32).tolist() for k, v in zip(rng.permutation(900)[:400], points, strict=True)}
    labels = {k: [None, 1, 2][k % 3] for k in vectors}
    bad = [(-1, None, 1), (-2, [None, *[0.0] * 15], 1), (-3, [float("nan")] * 16, None), (-4, [float("-inf")] * 16, 2)]
    schema = "vec_id bigint, embedding array<float>, label int"
    spark.createDataFrame([(k, v, labels[k]) for k, v in vectors.items()] + bad, schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, digest = _codes(vectors)
    by_label = {x: sum(codes[k][1] for k in codes if labels[k] == x) for x in (None, 1, 2)}
    got = {r["vec_id"]: tuple(r)[1:] for r in jobs.embedding_codes(spark, str(tmp_path)).collect()}
    assert got == {k: (*codes[k], by_label[labels[k]], digest) for k in codes}


def test_vector_codes_of_few_none_and_unfit_vectors(spark):
    schema = "id bigint, v array<float>, error string"
    few = spark.createDataFrame([(None, [0.5] * 8, "x"), (2, [0.5] * 8, "y"), (2, [0.0] * 8, None)], schema)
    found, books = vector_codes.compress(few.withColumnRenamed("error", "note"), "id", "v", ["note"])
    assert sorted((r["note"] or "", r["code"], r["error"]) for r in found.collect()) == [("", "00" * 8, 0), ("x", "01" * 8, 0), ("y", "01" * 8, 0)]
    assert books.entries.shape == (8, 2, 1)
    assert vector_codes.compress(few.limit(0), "id", "v", [])[0].count() == 0
    for vectors in ([[0.0] * 9], [[0.0] * 8, [0.0] * 16], [[1e9] * 8]):
        with pytest.raises(ValueError, match="component"):
            vector_codes.compress(spark.createDataFrame([(k, v, None) for k, v in enumerate(vectors)], schema), "id", "v", [])
