"""Periodic runs, spelling variants and shards against plain versions of the same."""

import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm import repeats, sharding, spelling

# Made-up texts with clashing column names: nulls, no words, repeated rows, a very long text.
ODD = [(1, None, "a"), (2, "", "b"), (None, " \n\t", None), (4, "no run here", "a"), (4, "no run here", "a"), (None, None, None)]
SCHEMA = "doc_id long, text string, runs string"


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


loops = st.builds(lambda part, n, cut: (part * n)[cut:], st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=6), st.integers(1, 7), st.integers(0, 3))


@settings(max_examples=500, deadline=None)
@given(st.lists(loops, max_size=5))
def test_runs_are_those_of_a_plain_search(parts):
    words = [word for part in parts for word in part]
    assert repeats.find_runs(words) == plain_runs(words)


def test_runs_collapse_to_one_period(spark):
    long = "x\ty " * 3 + "go on " * 20_000 + "end"
    docs = spark.createDataFrame([*ODD, (7, "1 2 3 1 2 3 1 2 3 1 2 3 1 4", "c"), (8, long, "c")], SCHEMA)
    rows = repeats.collapse_runs(docs).collect()
    assert len(rows) == len(ODD) + 2
    by_id = {r.doc.doc_id: r for r in rows}
    assert (by_id[7].text, [tuple(x) for x in by_id[7].runs]) == ("1 2 3 4", [(0, 13, 3)])
    assert (by_id[8].text, [tuple(x) for x in by_id[8].runs]) == ("x y x y x y go on end", [(6, 40_000, 2)])
    assert Counter((r.text, len(r.runs)) for r in rows if r.doc.doc_id not in (7, 8)) == {("", 0): 4, ("no run here", 0): 2}
    assert repeats.collapse_runs(docs.limit(0)).count() == 0


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=500, deadline=None)
@given(st.text("abé", min_size=1, max_size=7), st.text("abé", max_size=1), st.integers(0, 7), st.integers(0, 1), st.sets(st.sampled_from(["ab", "ba", "aa", "^a", "b$", "éa", "bé"])))
def test_words_one_letter_apart_share_unaffected_grams(word, letter, place, gone, frequent):
    other = word[:place] + letter + word[place + gone :]
    if other and one_apart(word, other):
        assert spelling.merged_grams(word, frequent) & spelling.merged_grams(other, frequent)


def test_variants_against_all_pairs(spark):
    counts = {
        "letter": 100, "lettre": 30, "leter": 9, "lettar": 20, "lettars": 4, "lettarz": 5, "letters": 500, "étage": 9, "étagère": 50,
        "étagere": 10, "abcdef": 5, "abcdeg": 5, "bcdefg": 5, "short": 99, "tétter": 20, "tetter": 20,
    }
    texts = [(1, " ".join([word.replace("l", "L")] * n), "x") for word, n in counts.items()]
    docs = spark.createDataFrame([*texts, *ODD[:3]], SCHEMA)
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in words if one_apart(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 5 * n else None for w, n in words.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert root("lettar") == "letters"
    for frequent in (0, 3, 1000):
        assert {tuple(r) for r in spelling.group_variants(docs, frequent=frequent).collect()} == expected
    assert spelling.group_variants(docs.limit(0)).count() == 0


def test_shards_hold_every_row_and_equal_bytes(spark, scratch):
    rows = [(i, "é" * (i * 37 % 500), "x") for i in range(3000)] + ODD + [(None, f"text {i}", None) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    sharding.write_shards(docs, f"{scratch}/shards", 7)
    back = sharding.read_shards(spark, f"{scratch}/shards", docs.schema).collect()
    assert Counter(tuple(r.doc) for r in back) == Counter(rows)
    assert all(r["size"] == len((r.doc.text or "").encode()) + 1 for r in back)
    filled, slots = Counter(), {}
    for r in back:
        filled[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(filled) == 7 and max(filled.values()) < 1.01 * min(filled.values())
    sharding.write_shards(docs.limit(0), f"{scratch}/none", 7)
    assert sharding.read_shards(spark, f"{scratch}/none", docs.schema).count() == 0


def test_one_more_shard_moves_few_documents():
    sizes = {place: 900 + zlib.crc32(str(place).encode()) % 200 for place in range(0, sharding.PLACES, 7)}
    before, after = sharding.deal_places(sizes, 16), sharding.deal_places(sizes, 17)
    moved = sum(before[p] != after[p] for p in sizes) / len(sizes)
    assert moved < 0.15  # a seventeenth must; without the ring it would be 16 of 17


def test_a_place_larger_than_a_shard_is_dealt():
    dealt = sharding.deal_places({1: 1000, 2: 1, 3: 1}, 3)
    assert sorted(dealt) == [1, 2, 3] and dealt[2] != dealt[1] != dealt[3]
