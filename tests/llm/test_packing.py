"""Packing against item-by-item best fit, and token ids against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.hashing import text_blocks
from ledgerlens.llm.packing import WordTokens, best_fit_plan, pack_documents, packed_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 23), max_size=120))
def test_plan_is_best_fit_decreasing(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan, fill = best_fit_plan(counts, 23), {}
    for length in sorted(counts, reverse=True):
        rows = plan[plan[:, 0] == length]
        for rank in range(counts[length]):
            _, first, sequence, each, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1]
            more, turn = divmod(rank - first, each)
            assert fill.setdefault(sequence + more, 0) == offset + turn * length
            fill[sequence + more] += length
    assert sorted(23 - x for x in fill.values()) == plain_best_fit(lengths, 23)


def check(rows, texts, capacity=2048):
    from tokenizers import Tokenizer

    tokenizer, sequences, lengths = Tokenizer.from_file(FILE), {}, []
    by_piece = {(r.doc_id, r.piece): r for r in rows}
    assert len(by_piece) == len(rows)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            own, row = ids[start:start + capacity], by_piece.pop((doc_id, piece))
            assert (row.start, row.length, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
            sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
            lengths.append(len(own))
    assert not by_piece
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) == len(plain_best_fit(lengths, capacity))


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "It's ΑΣ, straße. É.a, \t x y <|endoftext|> 12,5 é", 4: "word " * 5000, 5: "a", 6: "a", -7: "\n\n"}
    docs = spark.createDataFrame([(k, v, "s", 1) for k, v in texts.items()], "doc_id long, text string, offset string, length int")
    check(pack_documents(docs, FILE).collect(), texts)
    assert pack_documents(docs.limit(0), FILE).count() == 0
    assert pack_documents(docs.selectExpr("cast(null as long) doc_id", "text"), FILE).count() == 9


def test_word_ids_match_the_tokenizer():
    from tokenizers import Tokenizer

    chance, tokenizer, own = random.Random(1), Tokenizer.from_file(FILE), WordTokens(open(FILE).read())
    texts = ["".join(chance.choice("aAbBsStT 'éÉ.,;1ß\ńİΣ漢<|>") for _ in range(60)) for _ in range(400)]
    for _ in range(2):
        for _, data, offsets in text_blocks(pa.array(texts)):
            ids, ranges = own(data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(ranges[:-1], ranges[1:], strict=True)] == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_documents_table(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()}
    check(packed_documents(spark, f"{data_root}/sf0.01").collect(), texts)
