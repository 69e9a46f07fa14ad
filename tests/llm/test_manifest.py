"""The Merkle manifest against trees built by plain recursion."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from downfield.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, width):
    """Root of nodes and, for each of them, its siblings (before, after) from the bottom up."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place):
            run = at // width * width
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + width])))
        nodes = [digest(*nodes[i:i + width]) for i in range(0, len(nodes), width)]
        place = [at // width for at in place]
    return nodes[0], paths


def replay(leaves, width):
    """Subroot, root and siblings of each (name, order, leaf), in their order."""
    leaves = sorted(leaves, key=lambda x: (x[0] is not None, (x[0] or "").encode(), x[1], x[2]))
    names = list(dict.fromkeys(x[0] for x in leaves))
    lower = [tree([x[2] for x in leaves if x[0] == name], width) for name in names]
    root, upper = tree([sub for sub, _ in lower], width)
    return [(*leaf, sub, root, path + above) for name, (sub, paths), above in zip(names, lower, upper)
            for leaf, path in zip([x for x in leaves if x[0] == name], paths)]


@pytest.mark.parametrize("width, levels", [(2, 8), (2, 2), (3, 1), (4, 2)])
def test_manifest_equals_recursion(spark, monkeypatch, width, levels):
    monkeypatch.setattr(manifest.climb, "__defaults__", (width, levels))
    names = ["b"] * 37 + ["é"] * 16 + ["z"] + [None] * 5 + ["Z"] * 9 + [""] * 2
    rows = [(name, i * 7 % 31, digest(str(i // 2))) for i, name in enumerate(names)]  # some equal orders, some equal rows
    frame = spark.createDataFrame(rows, "name string, place int, leaf string").repartition(3)
    got = manifest.manifest(frame, "name", "place", width).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted(map(repr, ((r.name, r.place, r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got))) == sorted(map(repr, replay(rows, width)))


def test_changed_rows_fail_their_proof(spark, tmp_path):
    rows = [(i, [None, "", "text é " * i][i % 3], ["en", None, "de"][i % 5 % 3], None if i % 4 == 0 else "src", None if i % 6 == 0 else i) for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: digest(*map(field, (i, source, lang, n, text)))
    want = {order: (leaf_, sub, root, digest(*[a + b for a, b in path])) for _, order, leaf_, sub, root, path in replay([(r[2], r[0], leaf(*r)) for r in rows], 2)}
    got = manifest.prove_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r[1:5]) for r in got} == want
    assert {r.doc_id for r in got if not r.verified} == {i for i, *_, n in rows if zlib.crc32(str(i).encode()) % 7 == 0 and n is not None}
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    frame = spark.createDataFrame([("a", 1, "x", 5)], "name string, place int, leaf string, root int")
    row = manifest.manifest(frame, "name", "place").first()
    assert (row.subroot, row.root, row.path) == ("x", "x", [])
    assert manifest.manifest(frame.where("place > 1"), "name", "place").count() == 0
