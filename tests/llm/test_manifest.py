"""The manifest against a plain one built from lists, on small, made-up rows."""

import hashlib

from shelfwise.llm import queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, text_in_copy string, proof string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def plain_tree(nodes):
    """The root, and each node's siblings level by level (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, k in enumerate(at):
            run = k - k % 16
            paths[n].append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 16])))
        nodes, at = [digest(*nodes[n : n + 16]) for n in range(0, len(nodes), 16)], [k // 16 for k in at]
    return nodes[0], paths


def test_manifest_equals_a_plain_one(spark):
    sizes = {"one": 1, "sixteen": 16, "seventeen": 17, "block": 256, "more": 257, "many": 5000, None: 20, "": 2, "é": 3, "z": 3}
    rows = [(1000 * g + n, source, None, n, f"Text {n}" if n % 7 else None) for g, (source, size) in enumerate(sizes.items()) for n in range(size)]
    rows += [rows[-1], (None, "z", None, None, None)]
    rows += [(10**6 + n, f"s{n:03}", "en", 1, "") for n in range(300)]
    copies = [r[4].lower() if r[4] and r[3] % 5 == 0 else r[4] for r in rows]
    table = spark.createDataFrame([(*r, c, "x") for r, c in zip(rows, copies)], SCHEMA)
    found = sorted((tuple(r) for r in queries.verified_copies(table).collect()), key=str)

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r[0] is not None, r[0] or 0, plain_leaf(r, r[4]), plain_leaf(r, c)) for r, c in zip(rows, copies) if r[1] == source)
        trees[source] = own, *plain_tree([leaf for _, _, leaf, _ in own])
    root, tops = plain_tree([trees[s][1] for s in sources])
    wanted = []
    for source, top in zip(sources, tops):
        own, subroot, paths = trees[source]
        for (named, doc, leaf, node), path in zip(own, paths):
            for left, right in path + top:
                node = digest(left, node, right)
            proof = digest(*(left + right for left, right in path + top))
            wanted.append((doc if named else None, leaf, subroot, root, proof, node, node == root))
    assert found == sorted(wanted, key=str)
    assert {r[-1] for r in found} == {True, False}
    assert queries.verified_copies(table.limit(0)).count() == 0
