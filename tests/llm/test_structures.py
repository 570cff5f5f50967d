"""Token files, Merkle proofs and conversation repair on small rows, against plain versions."""

import functools
import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import conversations, merkle, token_files

DOCS = "doc_id bigint, source string, text string, tree string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---- token files -------------------------------------------------------------------

@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_match_the_tokenizer(spark, scratch, vocabulary):
    texts = ["It's 12 o'clock,\n\nÉTÉ  été x y\x1cz", None, "", "   ", "漢字かな" * 200, "a" * 5000, "same", "same", "İSTANBUL ΣΑΣ"]
    docs = spark.createDataFrame([(i * 7 % 11, "s", t, "", "") for i, t in enumerate(texts)] + [(None, "s", "no id", "", "")], DOCS)
    with open(vocabulary, encoding="utf-8") as file:
        token_files.write_token_files(docs.repartition(3), file.read(), f"{scratch}/ids")
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    expected = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0]))
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for row, (doc_id, text) in zip(got, expected, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(row) == (doc_id, start, len(ids), ids)
        start += len(ids)
    assert "orc" in " ".join(os.listdir(f"{scratch}/ids"))


def test_words_with_different_marks_are_learned_once(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        description = file.read()
    encoder, tokenizer = token_files.Encoder(description), Tokenizer.from_str(description)
    marks = [chr(c) for c in range(33, 127) if not chr(c).isalpha()]
    texts = [" ".join(word + mark + tail for mark in marks for tail in ("", "s", "'ll", mark))
             for word in ("house", "été", "Aİ", "don't", "i̇")]
    ids, sizes = encoder.encode(pa.array(texts), 1)
    assert ids.tolist() == [i for t in texts for i in [*tokenizer.encode(t, add_special_tokens=False).ids, 1]]
    assert sum(sizes) == len(ids)
    assert [word for word in encoder.places if word.startswith("house")] == ["house"]
    accents = ["H\u0331 h\u0331 J\u030c E\u0301 HOUSE House", "HOUSE"]
    assert encoder.encode(pa.array(accents), 1)[0].tolist() == [
        i for t in accents for i in [*tokenizer.encode(t, add_special_tokens=False).ids, 1]]


def test_a_full_table_keeps_the_words_at_hand(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        description = file.read()
    encoder, tokenizer, learned = token_files.Encoder(description, most=5), Tokenizer.from_str(description), []
    learn = encoder._learn
    encoder._learn = lambda words: (learned.extend(words), learn(words))
    for text in ("one two three four", "two unbelievable three houses", "houses two", "one"):
        ids, _ = encoder.encode(pa.array([text]), 1)
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert learned == ["one", "two", "three", "four", "unbelievable", "houses", "one"]


def test_token_files_of_an_empty_table(spark, scratch, vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        token_files.write_token_files(spark.createDataFrame([], DOCS), file.read(), f"{scratch}/ids")
    assert token_files.read_token_files(spark, f"{scratch}/ids").count() == 0


# ---- Merkle proofs -----------------------------------------------------------------

def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_proofs_lead_to_the_root(spark):
    # One group needs two buckets of levels; others have one row, repeated rows or no name.
    rows = [(i, "large", f"text {i}") for i in range(1500)] + [(1, "é", None), (2, None, ""), (3, None, "ü"), (4, "", "x"), (5, "twice", "y"), (5, "twice", "y")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS).repartition(5)
    also = {"changed": merkle.row_digest(F.col("doc_id"), F.lit("other"))}
    proofs = merkle.prove(docs, ["doc_id", "text"], also=also).withColumns({
        "folded": merkle.fold(F.col("leaf"), F.col("path")), "other": merkle.fold(F.col("changed"), F.col("path"))}).collect()
    groups = {}
    for doc_id, source, text in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(source, []).append(sha(field(doc_id), field(text)))
    roots = {k: plain_root(v) for k, v in groups.items()}
    root = plain_root([roots[k] for k in sorted(roots, key=lambda k: (k is not None, (k or "").encode()))])
    source_of = {sha(field(i), field(t)): s for i, s, t in rows}
    assert sorted(p.leaf for p in proofs) == sorted(sum(groups.values(), []))
    for p in proofs:
        assert (p.subroot, p.root, p.folded) == (roots[source_of[p.leaf]], root, root)
        assert p.other != root
    assert merkle.prove(docs.where("false"), ["doc_id", "text"]).count() == 0


# ---- conversation repair -------------------------------------------------------------

def cheapest(messages):
    """``(cost, initials, messages)`` of the best repair by trying everything."""
    seen, faults = set(), []
    for role, text in messages:
        faults.append("gone" if not text.strip(" \t\n\v\f\r") or (role, text) in seen else "cut" if text.rstrip()[-1] not in ".!?" else "")
        seen.add((role, text))
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @functools.cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(messages) and last in ("", "a") else []

        def add(cost, edit, message, then):
            ways.append((then[0] + cost, edit + then[1], message + then[2]))

        for new in allowed[last]:
            if new in names and inserted < 4:
                add(5, "I", ((names[new], ""),), best(i, new, inserted + 1))
            if i < len(messages) and faults[i] != "gone":
                role, text = messages[i]
                more = 5 if faults[i] else 0
                if role[0] == new:
                    add(more, "K", ((role, text),), best(i + 1, new, 0))
                if new in names:
                    add(more + 1, "R", ((names[new], text),), best(i + 1, new, 0))
        if i < len(messages):
            add(2, "D", (), best(i + 1, last, 0))
        return min(ways) if ways else (10 ** 9, "", ())

    return best(0, "", 0)


def test_repairs_are_the_cheapest(spark):
    chance = random.Random(2)
    # Made up for the test.
    talks = {c: [(chance.choice(["system", "user", "assistant", "assistant", "tool", " "]), chance.choice(["Yes.", "No.", "Why?", "and", " ", "", f"{t}!"]))
                 for t in range(chance.randrange(1, 9))] for c in range(300)}
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    chance.shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string").repartition(4)
    edits = conversations.repair(messages)
    got = {r.conv_id: r for r in conversations.summarise(edits).collect()}
    for c, talk in talks.items():
        cost, audit, repaired = cheapest(tuple(talk))
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, audit, sha(text)), talk
        assert got[c].gaps == 0
    kept = [r for r in edits.where("conv_id = 7").collect() if r.edit != "D"]
    assert [(r.role, r.text) for r in kept] == list(cheapest(tuple(talks[7]))[2])


def test_nulls_copies_and_missing_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 7, None, None), (None, 1, "user", "Alone.")]
    summary = conversations.summarise(conversations.repair(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")))
    got = {r.conv_id: tuple(r)[1:8] for r in summary.collect()}
    assert got[1] == (3, 1, 1, 0, 2, 4, "KKDD")
    assert got[None][-2:] == (2, "D")
    assert conversations.repair(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_a_long_conversation_waits_in_a_file():
    batches = [pa.record_batch({"n": list(range(k * 10, k * 10 + 10))}) for k in range(20)]
    backlog = conversations.Backlog(memory=300)
    for batch in batches:
        backlog.add(batch)
    assert backlog.file is not None
    assert [b.to_pydict() for b in backlog.reversed()] == [b.to_pydict() for b in reversed(batches)]
