import os
import random

import numpy as np
import tiktoken

from fxlake.llm.byte_bpe import PATTERN, decode_ids, encode_texts, read_vocabulary
from tests.llm.rows import ODD_ROWS, documents


def test_ids_equal_whole_text_encoding_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=read_vocabulary(path), special_tokens={})
    rng = random.Random(7)
    bits = ["word", " ", "  ", "\n", " \n ", "'s", "don't", "12", "...", "é", "語", " ", "\t", "A", " x", "<|endoftext|>", "\U0001f600", "　 "]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 900))) for _ in range(150)] + [" " * 500, "x" * 700, "語" * 400]
    rows = [*enumerate(texts), *ODD_ROWS, (0, texts[0]), (0, texts[1])]
    encoded = encode_texts(documents(spark, rows), path, chunk_chars=100, overlap=40)
    got = sorted((str(r.doc_id), np.frombuffer(r.ids, np.uint32).tolist(), bytes(r.decoded)) for r in decode_ids(encoded, path).collect())
    assert got == sorted((str(d), whole.encode_ordinary(t or ""), (t or "").encode()) for d, t in rows)
