"""Ranked search, fill-in-the-middle and example packing, against plain versions on small rows that the tests make up."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sigflow.llm import fill_in_middle, instruction_packing, lexical_search, queries, tokens
from tests.compare import assert_same_rows

SCHEMA = "doc_id long, text string, item_id long, rank string, output int, draw_0 long, sequence_id string"
WORDS = "alpha Beta gamma éclair 流 river 42 x1".split()


def text(seed, n):
    rng = np.random.default_rng(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "_", " "]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty and blank texts, ties, repeated rows, null ids, one very long text, and columns named like those of results."""
    texts = [None, "", " \n\t", "one", "alpha river", "river alpha", "Éclair éclair ÉCLAIR", "a\n\n\nb\n", "\n", "no break", "<P> is a mark",
             "ends in <M", "> begins so", *(text(i, 5 * i) for i in range(30)), text(99, 60_000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, "alpha river"), (None, "alpha river"), (None, None)]
    return [(*row, 1, "x", 2, 3, None) for row in rows]


def plain_terms(value):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (value or "").translate(lower))


def plain_ranking(docs, items, top):
    counts = [(doc_id, Counter(plain_terms(value))) for doc_id, value in docs]
    every, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for item, value in items:
        wanted[item] |= set(plain_terms(value))
    for item, terms in wanted.items():
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * every // total
            scored.append((-sum(math.floor(1000 * math.log((2 * every + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in terms if t in c), math.inf if doc_id is None else doc_id))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1):
            yield item, rank, None if doc_id == math.inf else doc_id, -score


@pytest.mark.parametrize("run_terms", [1 << 20, 4])
def test_ranking_matches_scores_of_all_pairs(spark, odd_rows, run_terms):
    items = [(1, "The River"), (2, "éclair: 流 x1"), (2, "gamma gamma"), (3, None), (4, "..."), (5, "unseen"), (6, text(7, 40)), (None, "alpha"), (6, text(7, 40))]
    got = lexical_search.rank_documents(spark.createDataFrame(odd_rows, SCHEMA).repartition(3),
                                        spark.createDataFrame(items, "item_id long, text string"), top=6, run_terms=run_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert_same_rows(got.collect(), list(plain_ranking([r[:2] for r in odd_rows], items, 6)))


def test_best_documents_are_the_same_after_each_sorting(monkeypatch):
    monkeypatch.setattr(lexical_search, "_PENDING", 0)
    scores = np.random.default_rng(0).integers(0, 5, (500, 7))
    best = lexical_search.BestDocuments(7, 3)
    for doc_id, row in enumerate(scores):
        best.add(doc_id, row)
    assert best.best().T.tolist() == [list(x) for item in range(7) for x in sorted((item, -s, d) for d, s in enumerate(scores[:, item].tolist()) if s)[:3]]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_ranking_matches_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert_same_rows(queries.ranked_documents(spark, folder).collect(), con.execute(queries.RANKED_DOCUMENTS_SQL).fetchall())


def plain_example(doc_id, value, rate, spm_rate):
    value = value or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", value)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    one, two = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:one], lines[one:two], lines[two:]))
    if not value or any(mark in value for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return doc_id, len(lines), "plain", None, None, value
    if h[3] % 100 < spm_rate:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate, spm_rate", [(100, 50), (40, 0), (0, 50)])
def test_examples_match_texts_cut_one_by_one(spark, odd_rows, rate, spm_rate):
    got = fill_in_middle.fill_in_middle(spark.createDataFrame(odd_rows, SCHEMA), rate=rate, spm_rate=spm_rate)
    assert_same_rows(got.collect(), [plain_example(*r[:2], rate, spm_rate) for r in odd_rows])
    restored = got.select("doc_id", fill_in_middle.original_text("output", "form")).collect()
    assert_same_rows(restored, [(r[0], r[1] or "") for r in odd_rows])


@pytest.mark.parametrize("window", [1, 7, 64])
def test_parts_move_alike_in_windows_of_any_size(monkeypatch, odd_rows, window):
    monkeypatch.setattr(fill_in_middle, "_WINDOW", window)
    texts = [r[1] for r in odd_rows if len(r[1] or "") < 500]
    draws = np.random.default_rng(1).integers(0, 1 << 32, (len(texts), 4))
    *_, outputs = fill_in_middle.arrange(pa.array(texts), draws, 100, 50)
    monkeypatch.undo()
    *_, forms, _, _, expected = fill_in_middle.arrange(pa.array(texts), draws, 100, 50)
    assert outputs.equals(expected)
    monkeypatch.setattr(fill_in_middle, "_WINDOW", window)
    assert fill_in_middle.rebuild(outputs, forms).to_pylist() == [t or "" for t in texts]


@pytest.fixture(scope="module")
def published():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def checked_sequences(pieces, capacity):
    """The pieces of each sequence, which must follow each other without a gap."""
    inside = defaultdict(list)
    for piece in pieces:
        inside[piece.sequence_id].append(piece)
    for own in inside.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert 0 < sum(p.length for p in own) <= capacity
    return inside.values()


@pytest.mark.parametrize("most_examples, most_loss", [(64, None), (3, 20), (1, 64)])
def test_example_packing_keeps_every_limit(spark, odd_rows, published, most_examples, most_loss):
    rows = [(i, r[1], f"Question {i}: {'why ' * (i % 40)}" if i % 3 else None) for i, r in enumerate(odd_rows)]  # made up for the test
    examples = spark.createDataFrame(rows, "doc_id long, text string, prompt string").repartition(2)
    pieces = instruction_packing.pack_examples(examples, 64, most_examples, most_loss, slots=16).collect()
    for own in checked_sequences(pieces, 64):
        length = sum(p.length for p in own)
        assert length == 64 or length & (length - 1) == 0
        assert len(own) <= most_examples and sum(p.loss_tokens for p in own) <= (most_loss or 64)
    of_doc = defaultdict(list)
    for piece in pieces:
        of_doc[piece.doc_id].append(piece)
    for doc_id, value, prompt in rows:
        asked, answer = (published.encode(part or "", add_special_tokens=False).ids for part in (prompt, value))
        own = sorted(of_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == [*asked, *answer, 1]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(asked) + len(answer) + 1} and sum(p.loss_tokens for p in own) == len(answer) + 1


@pytest.mark.parametrize("job, end_id", [(queries.packed_documents, 0), (queries.packed_examples, 1)])
def test_packed_tables_hold_every_id_once(spark, sf0001, published, job, end_id):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    ids = {r.doc_id: np.array([*published.encode(r.text or "", add_special_tokens=False).ids, end_id], "<u4") for r in docs}
    pieces = job(spark, sf0001).collect()
    checked_sequences(pieces, 2048)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
    assert sorted((p.doc_id, i) for p in pieces for i in range(p.start, p.start + p.length)) == sorted((d, i) for d, own in ids.items() for i in range(len(own)))


def test_checksums_of_examples(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert_same_rows(queries.fill_in_middle_documents(spark, odd).collect(),
                     [(*plain[:5], sha(plain[5]), sha(value or "")) for i, value in texts.items() for plain in [plain_example(i, value, 100, 50)]])


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(items.select("text", "item_id", "item_id").toDF("text", "doc_id", "item_id"), items.limit(0)).count() == 0
    assert fill_in_middle.fill_in_middle(none).select(fill_in_middle.original_text("output", "form")).count() == 0
    assert instruction_packing.pack_examples(none).count() == 0
