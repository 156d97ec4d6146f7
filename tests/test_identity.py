"""Artist clusters equal the connected components found by a brute-force union-find."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from starmart import session
from starmart.operators import graph
from starmart.plans.identity import run_artist_identity_clusters


def _norm(s):
    return None if s is None else re.sub(" +", " ", s.lower().strip(" "))


def brute_force_clusters(path: str) -> dict[str, tuple[str, int]]:
    rows = pq.read_table(path).to_pylist()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key: dict[tuple, str] = {}
    for r in rows:
        a = r["artist_id"]
        if a is None:
            continue
        parent.setdefault(a, a)
        keys = [("n", _norm(r["artist_name"]))]
        if r["title"] is not None and r["duration"] is not None:
            keys.append(("r", _norm(r["title"]), r["duration"]))
        for k in keys:
            if k[1] is None:
                continue
            if k in first_by_key:
                union(a, first_by_key[k])
            else:
                first_by_key[k] = a
    comps: dict[str, list[str]] = {}
    for a in parent:
        comps.setdefault(find(a), []).append(a)
    out = {}
    for members in comps.values():
        cid = min(members)
        for a in members:
            out[a] = (cid, len(members))
    return out


def test_clusters_match_union_find(spark, table_set):
    folder, _ = table_set
    got = {r.artist_id: (r.cluster_id, r.cluster_size) for r in run_artist_identity_clusters(spark, folder).collect()}
    assert got == brute_force_clusters(f"{folder}/song_catalog.parquet")


def test_chain_links_transitively(spark):
    # Made-up catalogue rows: A~B share a name, B~C share a recording, D is alone.
    rows = [
        ("A", "The  Band", "x", 1.0), ("B", " the band ", "y", 2.0),
        ("C", "Other", "Y", 2.0), ("D", "Solo", "z", 3.0),
    ]
    catalog = spark.createDataFrame(rows, "artist_id string, artist_name string, title string, duration double")
    from starmart.plans.identity import artist_clusters

    got = {r.artist_id: (r.cluster_id, r.cluster_size) for r in artist_clusters(catalog).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def test_a_long_chain_becomes_one_component_in_few_passes(spark, monkeypatch):
    passes = []
    digest = graph._digest
    monkeypatch.setattr(graph, "_digest", lambda links: passes.append(1) or digest(links))
    order = random.Random(3).sample(range(1000), 1000)
    chain = spark.createDataFrame(list(pairwise(order)), "a long, b long")
    got = graph.components_of_links(chain, "a", "b").collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}
    assert len(passes) <= 14


def test_links_with_null_or_equal_ends_are_ignored(spark):
    links = spark.createDataFrame([(1, None), (2, 2), (5, 4), (4, 5), (5, 4)], "a long, b long")
    assert sorted(map(tuple, graph.components_of_links(links, "a", "b").collect())) == [(4, 4), (5, 4)]
    assert graph.components_of_links(links.limit(0), "a", "b").count() == 0


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session._require_local_master("spark://master:7077")
    session._require_local_master("local[8]")
