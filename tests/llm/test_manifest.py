"""Hash trees against a plain recursive build."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from dialtrail.llm.manifest import check_copies, digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes`` and, for each, its siblings level by level as (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 16
            path.append((nodes[first:i], nodes[i + 1 : first + 16]))
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def test_manifest_equals_a_recursive_build(spark):
    rng = random.Random(6)
    sizes = {None: 3, "": 1, "a": 300, "b": 17, "é": 256, "漢": 4400, **{f"s{i}": rng.randint(1, 40) for i in range(14)}}
    rows = [(rng.randint(0, 10**6), s, h(str(rng.random()))) for s, n in sizes.items() for _ in range(n)]
    rows += rows[:2] + [(None, "a", h("no id"))]
    frame = spark.createDataFrame([(*r, h(r[2]) if (r[0] or 0) % 5 == 0 else r[2], "x") for r in rows], "doc_id long, source string, leaf string, copy string, path string")
    key = lambda r: (r[0] is not None, r[0] or 0, r[2])
    trees = [tree([r[2] for r in sorted((r for r in rows if r[1] == s), key=key)]) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))]
    root, tops = tree([t[0] for t in trees])
    expected = []
    for s, (subroot, paths), top in zip(sorted(sizes, key=lambda s: (s is not None, (s or "").encode())), trees, tops):
        for r, path in zip(sorted((r for r in rows if r[1] == s), key=key), paths):
            node = h(r[2]) if (r[0] or 0) % 5 == 0 else r[2]
            for left, right in path + top:
                node = h(*left, node, *right)
            proof = h(*(d for left, right in path + top for d in left + right))
            expected.append((r[0], r[2], subroot, root, proof, node, node == root))
    order = lambda r: (r[1], r[0] or -1)
    for levels in (1, 3):
        found = [tuple(r) for r in check_copies(frame.repartition(5), levels).collect()]
        assert sorted(found, key=order) == sorted(expected, key=order)
    assert check_copies(frame.limit(0)).count() == 0


def test_digest_tells_nulls_and_lengths_apart(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == sha256("2:12-2:é".encode()).hexdigest()
