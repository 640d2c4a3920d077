import os
import random
from collections import defaultdict

import numpy as np
import zlib
from tokenizers import Tokenizer

from fxlake.llm.packing import best_fit_decreasing, pack_documents
from tests.llm.rows import ODD_ROWS, documents, sentence


def plain_best_fit(lengths, window):
    """Number of windows when each piece in turn takes the tightest one."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= n
        else:
            rooms.append(window - n)
    return len(rooms)


def test_runs_of_places_need_as_many_windows_as_single_pieces():
    rng = random.Random(8)
    for _ in range(50):
        lengths = [rng.choice([1, 5, 7, 16, 30, 33, rng.randrange(1, 65)]) for _ in range(rng.randrange(1, 200))]
        places = best_fit_decreasing({n: lengths.count(n) for n in set(lengths)}, 64)
        assert max(p[4] + -(-p[2] // p[3]) for p in places) == plain_best_fit(lengths, 64)


def test_pieces_hold_every_id_once_and_fill_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(9)
    rows = [(i, " ".join(sentence(rng, rng.choice([3, 80, 300, 1500])))) for i in range(60)] + [r for r in ODD_ROWS if r[0]]
    tokenizer, pieces, places = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(spark, rows), path).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == {r[0] for r in rows}
    for doc_id, text in rows:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 2048
    assert sorted(places) == list(range(len(places)))


def test_repeated_rows_and_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, [(1, "a b c")] * 5 + [(None, "x")])
    got = pack_documents(docs, path).collect()
    assert len({(r.sequence_id, r.offset) for r in got}) == 6
    assert pack_documents(docs.limit(0), path).count() == 0
