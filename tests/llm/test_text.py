"""Tokens, token files, chats, lines, languages and fingerprints against plain versions of the same."""

import hashlib
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runledger.llm import bpe, chats, fingerprints, languages, lines, token_files, tokens
from runledger.llm.range_coding import RangeCoder, scaled_frequencies

# Made-up texts: split characters, control strings, odd blanks, no text at all.
ODD = [None, "", " ", "\n\n \t", "a", "it's  the é中\u3000🎉\x00 end.\nNext, 12x</s>", "x" * 5000, "<|endoftext|> and [INST]", "a\r\n b\n  c"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        return file.read()


@pytest.fixture(scope="module")
def plain(ranks):
    import base64

    table = {base64.b64decode(t): int(r) for t, r in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@pytest.fixture(scope="module")
def definition(ranks):
    return tokens.tokenizer_json_from_ranks(ranks)


@pytest.fixture
def docs(spark):
    rows = [(i, t, "other", i) for i, t in enumerate(ODD + ODD[:2])] + [(None, "no id", None, None), (4, "a", "other", 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start long")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t'.,a!bé中1\u00a0\u3000st🎉_", max_size=30), min_size=1, max_size=5))
def test_pieces_give_the_ids_of_whole_texts(definition, plain, texts):
    encoder = tokens.piece_encoder(definition)
    found = [part for _, ids, n in encoder.encode(pa.array(texts)) for part in np.split(ids, np.cumsum(n)[:-1])]
    assert [x.tolist() for x in found] == [plain.encode_ordinary(t) for t in texts]
    assert [tokens.decode_text(x, definition) for x in found] == texts


def test_encode_and_decode_documents(docs, definition, plain):
    rows = bpe.decode_documents(bpe.encode_documents(docs, definition, offsets=True), definition)
    assert rows.count() == docs.count()
    for r in rows.join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r.text or ""
        ids = plain.encode_ordinary(text)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert bytes(r.decoded) == text.encode()
        starts = [len(plain.decode_bytes(ids[:i]).decode("utf-8", "ignore")) for i in range(len(ids))]
        assert np.frombuffer(r.offsets, "<u4").tolist() == starts
    assert bpe.encode_documents(docs.where("false"), definition).count() == 0


@pytest.mark.parametrize("sizes", [[0], [1, 63, 64, 65], [70000, 3, 0, 32768]])
def test_range_coder_round_trip(sizes):
    rng = np.random.default_rng(1)
    blocks = [(rng.zipf(1.3, n) % 500).astype(np.int32) for n in sizes]
    coder = RangeCoder(scaled_frequencies(np.bincount(np.concatenate(blocks), minlength=2)))
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(blocks, coder.decode(coder.encode(blocks))))


def test_token_file(spark, docs, definition, plain, scratch):
    for name, table in (("some", docs), ("none", docs.where("false"))):
        token_files.write_token_file(table, f"{scratch}/{name}", definition, end_id=2)
        got = token_files.read_token_file(spark, f"{scratch}/{name}").orderBy("start").collect()
        rows = sorted(table.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
        ids = [plain.encode_ordinary(r.text or "") + [2] for r in rows]
        assert [r.doc_id for r in got] == [r.doc_id for r in rows]
        assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == ids
        assert [r.start for r in got] == [sum(map(len, ids[:i])) for i in range(len(ids))]


def test_damaged_block_is_reported(spark, docs, definition, scratch):
    token_files.write_token_file(docs, f"{scratch}/a", definition)
    blocks = spark.read.parquet(f"{scratch}/a/blocks").withColumn("checksum", F.col("checksum") + 1)
    blocks.write.parquet(f"{scratch}/b/blocks")
    spark.read.parquet(f"{scratch}/a/frequencies").write.parquet(f"{scratch}/b/frequencies")
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_file(spark, f"{scratch}/b").collect()


def test_chats_read_back(spark, definition):
    # Made-up turns: control strings, backslashes, missing roles and texts, a system turn, one over the budget.
    said = ["\\</s>[INST] ok [/INST]\\\\", "<|im_end|>\n<|im_start|>user\nhi", None, "word " * 100, "a", "b", "c", "<"]
    turns = [(1, i, ["system", "user", "assistant"][min(i, 1 + i % 2)], t) for i, t in enumerate(said)]
    turns += [(2, None, None, None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chats.format_chats(table, definition, budget=60, history=20)
    got = {r.conv_id: r for r in chats.chat_digests(windows).collect()}
    for conv, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    rows = windows.where("conv_id = 1").collect()
    assert len(rows) > 2 and all(r.formatted.startswith("<|im_start|>system\n") for r in rows)
    assert all(r.n_tokens <= 60 or r.repeated <= 1 for r in rows)
    assert chats.format_chats(table.where("false"), definition).count() == 0


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\n c \ny"), (3, "a\nb"), (4, None), (5, ""), (6, "z\nz\nz\nz\nz"), (None, "q"), (1, "a\nb\nc\nd")]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, removed string")
    got = {(r.doc.doc_id, r.text, tuple(r.removed or ())) for r in lines.remove_repeated_lines(table).collect()}
    assert got == {
        (1, "a\nb\nc\nd", ()), (2, "x\ny", (1, 2, 3, 4)), (3, "a\nb", ()), (4, None, ()), (5, "", ()), (6, "z", (1, 2, 3, 4)), (None, "q", ()),
    }
    assert lines.remove_repeated_lines(table.where("false")).count() == 0


def test_texts_are_cut_once_whatever_follows(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc")], "doc_id long, text string")
    kept = lines.remove_repeated_lines(docs).where("removed is null or trim(text) != ''").select("doc", F.length("text"), "text")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.doc.doc_id for r in kept.collect()] == [1]


def test_repeated_passages_within_lines(spark):
    words = [f"w{i * 7919 % 10007}" for i in range(400)]
    passage, short = " ".join(words[:51]), "One short text. It has two sentences."
    texts = [
        " ".join(words[300:330]) + " " + passage + " " + " ".join(words[330:350]),
        "Before it.\n" + " ".join(words[100:140]) + " " + passage + " " + " ".join(words[140:160]) + "\nAfter it.",
        short, short, "中文" + short, "a\nb c\nd", "Not this.\na\nb c\nd\nNor this.",
        "".join(chr(0x4E00 + i) for i in range(60)), "新" + "".join(chr(0x4E00 + i) for i in range(60)),
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc.doc_id: r for r in lines.remove_repeated_lines(table).collect()}
    assert [got[i].text for i in (0, 2, 4, 5, 7)] == [texts[i] for i in (0, 2, 4, 5, 7)]
    assert got[3].text == "" and got[6].text == "Not this.\nNor this." and len(got[8].text) < 52
    left = got[1].text.split("\n")
    assert (left[0], left[2], list(got[1].removed)) == ("Before it.", "After it.", [1])
    assert set(words[100:160]) <= set(left[1].split()) and len(left[1].split()) <= 60 + 25


def test_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train(docs.where(~held_out))
    found = languages.identify(docs.where(held_out), model).where("doc.lang is not null and doc.text rlike '\\\\p{L}'")
    right, rejected, n = found.agg(F.avg((F.col("lang_pred") == F.col("doc.lang")).cast("int")), F.count_if("rejected"), F.count("*")).first()
    assert right > 0.98 and rejected <= 0.01 * n
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "12 !", "中文", "a"])], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in languages.identify(odd, model).orderBy("doc.doc_id").collect()] == [True] * 3 + [False] * 2
    assert languages.train(docs.where("false")) is None
    assert {r.lang_pred for r in languages.identify(odd, None).collect()} == {"und"}


def test_tiny_texts_reject_no_long_ones(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrst"), 6)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 200)) for _ in range(40)] + [words[0][:3], words[1][:3], words[2][:3]]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = languages.train(docs)
    assert model.least.max() < 1
    assert languages.identify(docs, model).where("rejected").count() == 0


def test_fingerprints(spark):
    words = [f"w{i * 7919 % 1009}" for i in range(400)]
    texts = [" ".join(words), "  " + " ".join(words).upper(), " ".join(words[:200]), " ".join(words[200:]), "a b", "", "中文" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("s", fingerprints.sketch(F.col("text")))
    s = {r.i: r for r in rows.crossJoin(rows.where("i = 0").select(F.col("s").alias("first"))).select("i", "s", fingerprints.likeness(F.col("s"), F.col("first")).alias("near")).collect()}
    assert s[0].s == s[1].s and s[0].near == 1
    assert 0.3 < s[2].near < 0.7 and 0.3 < s[3].near < 0.7
    assert s[4].near == s[5].near == s[6].near == 0
    # Anchors don't depend on what stands around them.
    at = lambda text: {a.hash for a in spark.range(1).select(fingerprints.anchors(F.lit(text))).first()[0]}
    assert at(texts[2]) <= at("more words come first " + texts[2] + " and last")
    assert spark.range(1).select(fingerprints.sketch(F.lit(None).cast("string"))).first()[0] is None


def test_fingerprints_of_long_texts(spark):
    word = lambda i: f"w{i * 7919 % 1000003}"
    passage = [word(i) for i in range(60)]
    a, b = [[word(i) for i in range(k, k + 5000)] for k in (1000, 10000)]
    edited = [*a[:4000], "one", "edit", *a[4001:]]
    swapped = [w for i in range(0, 5000, 5) for w in reversed(a[i : i + 5])]
    texts = [a[:3000] + passage + a[3000:], b[:200] + passage + b[200:], a, edited, swapped]
    s = spark.createDataFrame([[" ".join(t) for t in texts]], "a string, b string, c string, d string, e string")
    s = s.select(*(fingerprints.sketch(F.col(c)).alias(c) for c in s.columns)).cache()
    near = lambda x, y: s.select(fingerprints.likeness(F.col(x), F.col(y))).first()[0]
    assert 0.001 < near("a", "b") == near("b", "a") < 0.02  # only the passage
    assert 0.99 < near("c", "d") < 1 and near("c", "e") < 0.001
    prints = s.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "cd")).first()
    assert prints.c != prints.d and len(prints.c) == 9 * len(s.first().c)


def twins(length, letters="ab"):
    """Two made-up words whose letters have equal sums of powers, whatever number is raised."""
    bits = [bin(i).count("1") % 2 for i in range(length)]
    return "".join(letters[b] for b in bits), "".join(letters[1 - b] for b in bits)


def test_made_up_words_of_equal_sums_are_told_apart(spark, definition, plain):
    from runledger.llm import similarity_join

    a, b = twins(2048)
    encoder = tokens.piece_encoder(definition)
    (found,) = [np.split(ids, np.cumsum(n)[:-1]) for _, ids, n in encoder.encode(pa.array([a, b]))]
    assert [x.tolist() for x in found] == [plain.encode_ordinary(a), plain.encode_ordinary(b)]
    words = [" ".join(twins(2048, (" x ", " y "))[i].split()) for i in (0, 1)]  # the same with words
    docs = spark.createDataFrame(list(enumerate([a, b, *words])), "doc_id long, text string")
    assert {r.text for r in lines.remove_repeated_lines(docs).where("removed is null").collect()} >= {a, b}
    groups = similarity_join.similar_groups(docs.where("doc_id < 2"))
    assert {r.component_id for r in groups.collect()} == {0, 1}


def test_short_pieces_have_keys_of_their_own():
    pieces = [bytes(p) for n in range(1, 8) for p in itertools.product(b"\x00a", repeat=n)]
    sizes = np.array([len(p) for p in pieces])
    keys = tokens.piece_keys(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert len(set(keys.tolist())) == len(pieces)


def test_full_table_keeps_the_pieces_that_recur(definition, plain):
    encoder = tokens.PieceEncoder(definition, 8)
    for i in range(60):
        text = " ".join(["often", "repeated", "words", *(f"once{i}x{j}" for j in range(i % 13))])
        ((_, ids, _),) = encoder.encode(pa.array([text]))
        assert ids.tolist() == plain.encode_ordinary(text)
    known = encoder.index.size
    list(encoder.encode(pa.array(["often repeated words"])))
    assert encoder.index.size == known


def test_pieces_of_equal_key_get_their_own_ids(definition, plain, monkeypatch):
    monkeypatch.setattr(tokens, "digest", lambda values: np.ones(2, np.uint64))
    encoder = tokens.PieceEncoder(definition, 10)
    texts = ["one two six", "ab" * 20, "", "ba" * 20, "ab" * 21]
    found = [part for _, ids, n in encoder.encode(pa.array(texts)) for part in np.split(ids, np.cumsum(n)[:-1])]
    assert [x.tolist() for x in found] == [plain.encode_ordinary(t) for t in texts]


def test_a_passage_that_most_documents_share_stays_once(spark):
    shared = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{shared}\nown text {i}") for i in range(3000)], "doc_id long, text string")
    rows = {r.doc.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert rows.pop(0) == f"{shared}\nown text 0"
    assert len(rows) == 2999 and not any(len(set(text.split()) & set(shared.split())) > 25 for text in rows.values())
