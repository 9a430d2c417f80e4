"""Packing: ids against whole-text encoding, and sequences that are gapless and few."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linetally.llm import packing
from linetally.llm.packing import best_fit, least_sequences, pack_documents, pack_pieces

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "it's we'll  x", "café   nbsp  x", "a  b", "　 wide 　 x", "é è à",
    "tab\t x\n y \n\n z ", "<|endoftext|> end", "emoji 😀 😀x", "x   y", "1 2 33 44!", "a \x1c b \x85 c", "a b", " a", "a ",
]


def _ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_and_sequences(spark):
    rng = random.Random(5)
    letters = "ab é\n ,. '"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs, capacity=64).collect()
    ids = {i: _ids(tokenizer, t) for i, t in enumerate(texts)}
    for i, own in ids.items():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r["length"] for r in pieces) == len(own) and all(r["length"] == 64 for r in pieces[1:])
        for r in pieces:
            part = np.array(own[r["start"] : r["start"] + r["length"]], "<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part), texts[i]
    _gapless(rows, 64)


def test_encoding_takes_little_memory(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_CHUNKS", 20_000)
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(400)) for _ in range(3000)]
    batch = pa.record_batch({"text": texts})
    tokens = packing.ChunkTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    found = []
    tracemalloc.start()
    for part in packing.text_slices(batch, "text", packing.SLICE_BYTES):
        ids, first = tokens.encode(part["text"])
        found += [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [zlib.crc32(np.array(tokens.tokenizer.encode_ordinary(x), np.uint32).tobytes()) for x in texts]
    assert peak < 128 * 1024 * 1024, peak


def _gapless(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_exchange_between_groups(spark):
    rng = random.Random(2)
    lengths = [rng.choice([40, 45, 60, 30, 20, 7]) for _ in range(3000)]
    rows = [(i, 0, 0, n, 0) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length int, ids_crc32 long")
    placed = pack_pieces(pieces, 100, 200).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(3000))
    assert _gapless(placed, 100) <= 1.05 * least_sequences(np.array(lengths), 100)


def test_bounds():
    assert least_sequences(np.array([60, 60, 60]), 100) == 3
    assert least_sequences(np.array([], int), 100) == 0
    bins, offsets, gaps = best_fit(np.array([60, 50, 50, 40]), 100)
    assert len(gaps) == 2 and gaps.sum() == 0 and offsets.tolist() == [0, 0, 50, 60]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
