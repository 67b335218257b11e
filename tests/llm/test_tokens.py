"""Encoding against the tokenizers library, and packing against its own rules."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from logtide.llm.bpe import BytePairEncoder, encode_texts, round_trip
from logtide.llm.packing import pack_documents, plan_packing

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_encoding_equals_the_library(path, texts):
    library, own, rng = tokenizers.Tokenizer.from_file(path), BytePairEncoder(path), random.Random(5)
    mixed = ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x1F300, 0x1F700), 32, 10, 39, 115]))
                     for _ in range(rng.randint(1, 50))) for _ in range(1500)]
    for batch in (list(texts.values()), mixed, ["we'll  it's\n's 's ''s", "a\x1c b　 ", "<|endoftext|>", ""]):
        want = [e.ids for e in library.encode_batch(batch, add_special_tokens=False)]
        got = own.encode_batch(batch)
        assert [g.tolist() for g in got] == want
        assert [own.decode(g) for g in got] == batch


def test_round_trip_of_a_table(path, docs, no_docs):
    ids = {r.doc_id: r.ids for r in encode_texts(docs, path).collect()}
    assert {r.doc_id: r.n_tokens for r in round_trip(docs, path).collect()} == {k: len(v) for k, v in ids.items()}
    assert round_trip(no_docs, path).count() == 0


def test_packing_holds_every_token_once(path, docs, texts, no_docs):
    encoder = BytePairEncoder(path)
    ids = {i: np.append(encoder.encode_batch([t])[0], 0).astype("<u4") for i, t in texts.items()}
    rows = pack_documents(docs, path, capacity=256).collect()
    at, sequences = dict.fromkeys(ids, 0), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == at[r.doc_id] and (r.piece == 0 or r.length == 256)
        at[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:at[r.doc_id]].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert at == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 256
    assert pack_documents(no_docs, path).count() == 0


def test_plan_is_close_to_the_least_possible():
    rng = np.random.default_rng(1)
    lengths = np.clip(np.exp(rng.normal(6.2, 1, 40_000)).astype(int), 1, 2048)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = plan_packing(histogram, 2048)
    assert plan.groupby("length")["n"].sum().to_dict() == histogram
    assert (plan["sequence"] + plan["n"]).max() <= 1.01 * lengths.sum() / 2048


def _fewest(lengths: list[int], capacity: int) -> int:
    """Least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(at: int, filled: list[int]) -> None:
        nonlocal best
        if len(filled) >= best:
            return
        if at == len(lengths):
            best = len(filled)
            return
        for i in range(len(filled)):
            if filled[i] + lengths[at] <= capacity and filled[i] not in filled[:i]:
                place(at + 1, filled[:i] + [filled[i] + lengths[at]] + filled[i + 1:])
        place(at + 1, filled + [lengths[at]])

    place(0, [])
    return best


def test_small_plans_against_the_fewest_sequences():
    rng, extra = random.Random(9), []
    for _ in range(300):
        lengths = sorted((rng.randint(1, 40) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = plan_packing({n: lengths.count(n) for n in lengths}, 40)
        extra.append(int((plan["sequence"] + plan["n"]).max()) - _fewest(lengths, 40))
    assert min(extra) == 0 and max(extra) <= 1
    assert extra.count(0) >= 0.95 * len(extra)
