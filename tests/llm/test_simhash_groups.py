"""SimHash fingerprints and their groups against brute force over all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.simhash_groups import link_fingerprints, near_copy_groups, near_links, simhash


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, radius):
    """Smallest value reachable from each, by search over all pairs."""
    root = {}
    for value in sorted(values):
        if value not in root:
            root[value], waiting = value, [value]
            while waiting:
                at = waiting.pop()
                for other in values:
                    if other not in root and ((at ^ other) & (1 << 64) - 1).bit_count() <= radius:
                        root[other] = value
                        waiting.append(other)
    return root


def flipped(rng, value, bits):
    for _ in range(bits):
        bit = rng.randrange(64)
        value ^= -1 << 63 if bit == 63 else 1 << bit
    return value


@pytest.mark.parametrize("shard_limit", [1, 2000])
def test_links_join_what_all_pairs_join(spark, shard_limit):
    rng = random.Random(5)
    centres = [rng.getrandbits(63) - 2 ** 62 for _ in range(60)]
    values = {0, *centres, *(flipped(rng, centre, rng.randrange(12)) for centre in centres[:12] for _ in range(25))}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.root for r in connected_components(link_fingerprints(table, 4, shard_limit)).collect()}
    assert {v: found.get(v, v) for v in values} == groups(values, 4)


@pytest.mark.parametrize("strangers", [0, 200])
def test_links_count_the_top_bit(strangers):
    others = np.random.default_rng(3).integers(-2 ** 63, 2 ** 63, strangers)
    for value in (5, -5):
        near = value ^ (-1 << 63) ^ 1 << 10
        sources, targets = near_links(np.array([value, near, *others], np.int64), 2)
        assert [{*link} for link in zip(sources, targets, strict=True)] == [{value, near}]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(links).where("root = 0").count() == 300
    assert connected_components(links.limit(0)).count() == 0


def test_near_copy_groups(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice(["the", "Of", "and", "Été", "on", "x1"]) + str(rng.randrange(99)) for _ in range(400)) for _ in range(4)]
    texts = [base[0], base[1], base[0] + " end", "", None, "One", "one ", base[2], base[1].upper(), " \n", base[3], base[0]]
    rows = [(20 - i, text, "x") for i, text in enumerate(texts)] + [(None, base[0], "x"), (20, base[0], "x"), (None, "alone here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_copy_groups(docs).collect()
    assert len(found) == len(rows)
    prints = {r.document.text: r.fingerprint & (1 << 64) - 1 for r in found}
    assert prints == {text: slow_simhash(text) for text in prints}
    root = groups(set(prints.values()), 4)
    ids = {}
    for doc_id, text, _ in rows:
        ids.setdefault(root[prints[text]], []).append(doc_id)
    for r in found:
        assert r.component_id == min((i for i in ids[root[prints[r.document.text]]] if i is not None), default=None)
    assert sum(r.representative for r in found) == len(ids)
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_long_text_is_hashed_whole():
    text = " ".join(np.random.default_rng(0).integers(0, 50, 70_000).astype(str))
    assert simhash(text, 4) & (1 << 64) - 1 == slow_simhash(text)
