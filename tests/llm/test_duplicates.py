"""Near duplicates and repeated passages against brute force."""

import hashlib
import random

import pytest

from tickbars.llm import repeats, simhash


def test_covering_masks_spare_any_two_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a))


@pytest.mark.parametrize("radius", [1, 2])
def test_links_connect_exactly_the_near_fingerprints(spark, radius):
    draw = random.Random(radius)
    seeds = [draw.getrandbits(64) for _ in range(40)]
    prints = {simhash.signed(draw.choice(seeds) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64)) for _ in range(300)}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), radius)
    groups = {r.node: r.root for r in simhash.connected_components(links).collect()}
    want = {p: p for p in prints}

    def root(p):
        while want[p] != p:
            p = want[p]
        return p

    for a in prints:
        for b in prints:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius:
                want[root(a)] = root(b)
    same = lambda group: {frozenset(p for p in prints if group(p) == g) for g in map(group, prints)}
    assert same(lambda p: groups.get(p, p)) == same(root)


def test_odd_documents_are_grouped(documents, odd_rows):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(odd_rows)).collect()}
    assert got[1] == got[2] == got[3] == ("0" * 16, 1) and got[4][1] == 4 and got[None][1] is None
    assert simhash.near_duplicates(documents([])).count() == 0


def test_groups_are_stored_and_not_found_again_by_each_use(documents):
    texts = [" ".join(f"w{i // 2}x{j}" for j in range(80)) + " end" * (i % 2) for i in range(12)]
    groups = simhash.near_duplicates(documents(list(enumerate(texts))))
    plan = groups._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Aggregate" not in plan


def cut_by_hand(rows, length):
    seen, results = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        removed = set()
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            removed |= set(range(i, i + length)) if window in seen else set()
            seen.add(window)
        kept = bytes(b for i, b in enumerate(data) if i not in removed)
        results[doc] = len(data), len(removed), sum(i - 1 not in removed for i in removed), hashlib.sha256(kept).hexdigest()
    return results


@pytest.mark.parametrize("crowd", [5000, 2])
def test_repeats_equal_brute_force(documents, odd_rows, crowd):
    draw = random.Random(3)
    passages = ["".join(draw.choices("abcdé ", k=draw.randint(60, 300))) for _ in range(8)]
    rows = [(10 + i, "".join(draw.choice([draw.choice(passages), "xy" * draw.randint(1, 90), draw.choice(passages)[9:200]])
                             for _ in range(draw.randint(0, 5)))) for i in range(80)]
    rows += [(100 + i, rows[i][1]) for i in range(9)] + [r for r in odd_rows if r[0] != 6] + [(6, "ab" * 900)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(documents(rows), 100, crowd).collect()}
    assert got == cut_by_hand(rows, 100)
