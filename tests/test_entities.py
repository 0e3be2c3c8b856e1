"""Identity clusters, late arrivals, sub-category imputation and anomaly scores."""

from __future__ import annotations

import re


def _brute_force_clusters(rows):
    """Union-find over customer ids linked by normalised email or phone digits."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = re.sub(r"[ \t\n\x0b\f\r]+", "", email.lower()).replace("@fake_", "@")
            if "@" in e and e not in ("", "na", "n/a", "none", "null", "-", "_", "unknown"):
                keys.append("e:" + e)
        if phone is not None:
            d = re.sub(r"[^0-9]", "", phone)
            if len(d) >= 7:
                keys.append("p:" + d)
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    out = {}
    for cid in parent:
        out[cid] = find(cid)
    sizes = {}
    for root in out.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {cid: (root, sizes[root]) for cid, root in out.items()}


def test_components_of_a_long_chain(spark):
    from batchwright.operators.graph import connected_components

    # Node i shares group i with node i + 1: one chain of 200 nodes, plus a lone node.
    pairs = [(i, f"g{i}") for i in range(200)] + [(i + 1, f"g{i}") for i in range(199)]
    membership = spark.createDataFrame(pairs, "node long, group string")
    nodes = spark.createDataFrame([(1000,)], "node long")
    got = {r.node: r.component for r in connected_components(membership, nodes).collect()}
    assert got == {**{i: 0 for i in range(200)}, 1000: 1000}
