"""Token files: read back against encoding whole texts, and boundaries against plain lists."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from linetally.llm.token_files import Boundaries, read_token_files, write_token_files

TEXTS = [None, "", " ", "a", "  two  spaces ", "it's we'll  x", "café   nbsp x", "<|endoftext|> end", "emoji \U0001f600x", "1 22!\n\n z "]


def _check(spark, path, rows, **options):
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, ids int").repartition(5)
    write_token_files(docs, path, **options)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    start = 0
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, (row[1] or "").encode()))
    for row, (doc_id, text) in zip(found, ordered, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_ids_come_back(spark, tmp_path):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("ab é\n ,. '", k=rng.randint(1, 400))) for _ in range(120)] + ["word " * 30000]
    rows = [(rng.randint(0, 10**12), text) for text in texts] + [(5, "twice"), (5, "twice"), (None, "no id"), (None, None)]
    _check(spark, f"{tmp_path}/small", rows, block_tokens=500)
    _check(spark, f"{tmp_path}/one", rows[:30])


def test_empty_table(spark, tmp_path):
    _check(spark, f"{tmp_path}/none", [])


def test_boundaries():
    rng = random.Random(6)
    for count, most in [(0, 1), (1, 1), (1, 10**6), (700, 1), (3000, 900), (2000, 100_000)]:
        ends = np.cumsum([rng.randint(1, most) for _ in range(count)])
        code = Boundaries.of(ends)
        assert code.all().tolist() == ends.tolist()
        assert [code.select(i) for i in range(count)] == ends.tolist()
        if count > 1000:
            assert 8 * (len(code.low) + len(code.high)) < count * (3 + np.log2(ends[-1] / count))
