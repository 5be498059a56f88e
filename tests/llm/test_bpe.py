"""Token ids against the library that the tokenizer file belongs to. All texts are made up for the test."""

import hashlib
import os
import random

import pytest
import tokenizers

from warchest.llm.bpe import encode_column


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(1)
    letters = [*"aaabcdeilnorstAEIS'.,!0123  \t\n", "é", "É", "ß", "Σ", "İ", "가", "漢", "😀", "é", "\x1c", "\x85",
               " ", "�", "\0", "<|endoftext|>", "<|startoftext|>", "<|", "'ll", " the ", " walking "]
    return ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(3000)] + [
        "", " ", "a" * 5000, "the" * 3000, "abab" * 500, "don't they'LL", "<|ENDOFTEXT|>", "\0<|endoftext|>"]


def test_same_ids_and_decoded_texts(spark, file):
    library = tokenizers.Tokenizer.from_file(file)
    texts = made_up_texts()
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, None])], "n int, text string, ids string")
    got = encode_column(df.repartition(3), file).orderBy("n").collect()
    want = library.encode_batch([*texts, ""], add_special_tokens=False)
    for row, encoding in zip(got, want, strict=True):
        assert row.bpe.ids == encoding.ids, row.text
        assert row.bpe.decoded == library.decode(encoding.ids, skip_special_tokens=False)
        assert row.ids == "x"
    digests = encode_column(
        df, file, parts=("n_tokens", "ids_sha256"), keep_text=False).orderBy("n").first().bpe
    ids = b"".join(k.to_bytes(4, "little") for k in want[0].ids)
    assert (digests.n_tokens, digests.ids_sha256) == (len(want[0].ids), hashlib.sha256(ids).hexdigest())
    assert encode_column(df.limit(0), file).count() == 0
