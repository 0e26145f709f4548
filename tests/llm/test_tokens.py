"""Token encodings against the tokenizer libraries, and exact round trips through files."""

import os
import random
from pathlib import Path
from time import process_time

import numpy as np
import pytest
from texts import random_documents, table

from arrivals_warehouse.llm.byte_pairs import decode_tokens, encode_texts, encoding, pieces
from arrivals_warehouse.llm.queries import rank_file
from arrivals_warehouse.llm.token_files import BATCH_SEQUENCES, WordTokens, open_file, read_token_files, sequence, token_folder, write_token_files

#: Parts of made-up texts that split patterns treat in special ways.
PARTS = ["a", "é", "'", "s", " ", "  ", "\n", " \n", "\xa0", " ", "1", "!", "漢", "the ", " x", "<|endoftext|>"]


def odd_texts(count, seed=1):
    pick = random.Random(seed)
    return ["".join(pick.choice(PARTS) * pick.choice([1, 1, 2, 20]) for _ in range(pick.randint(0, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()


def test_pieces_encode_like_the_whole_text():
    own = encoding(rank_file())
    for text in odd_texts(400):
        cut = list(pieces(text, 40, 12))
        assert "".join(cut) == text
        assert [i for p in cut for i in own.encode_ordinary(p)] == own.encode_ordinary(text)


def test_very_long_runs_are_cut_at_their_ends():
    own = encoding(rank_file())
    text = "one two " * 9_000 + "a" * 300_000 + " three four" * 30_000 + " " * 50_000 + "five"
    cut = list(pieces(text))
    assert "".join(cut) == text and len(cut) > 10
    assert [i for p in cut for i in own.encode_ordinary(p)] == own.encode_ordinary(text)


def test_encoding_and_decoding_round_trip(spark):
    ranks = rank_file()
    rows = random_documents(20) + [(2000 + k, text) for k, text in enumerate(odd_texts(30))]
    texts = dict(rows)
    for row in decode_tokens(encode_texts(table(spark, rows), ranks), ranks).collect():
        assert row["ids"] == encoding(ranks).encode_ordinary(texts[row["doc_id"]] or "")
        assert bytes(row["decoded"]) == (texts[row["doc_id"]] or "").encode()


def test_words_give_the_tokens_of_the_text(definition):
    own, texts = WordTokens(definition), odd_texts(400, seed=2)
    for text, found in zip(texts, own.encode(texts)):
        assert np.frombuffer(found, own.type).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_known_words_take_a_fifth_of_the_time_of_encoding(definition):
    own, pick = WordTokens(definition), random.Random(3)
    # Made-up words; all are known after the first pass over the texts.
    words = ["".join(pick.choices("abcdefghijkl", k=7)) for _ in range(20_000)]
    texts = [" ".join(pick.choices(words, k=400)) for _ in range(200)]
    own.encode(texts)

    def seconds(encode):
        start = process_time()
        encode(texts)
        return process_time() - start

    def plain(texts):
        return own.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    looked_up, encoded = zip(*((seconds(own.encode), seconds(plain)) for _ in range(7)))
    assert 5 * min(looked_up) < min(encoded)


def test_words_stay_right_when_older_ones_are_forgotten(definition):
    own, texts = WordTokens(definition, most_words=5), odd_texts(100, seed=4)
    for text in texts + texts[::-1]:
        assert np.frombuffer(own.encode([text])[0], own.type).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_all_documents_in_order(spark, definition):
    rows = random_documents(60)
    documents = table(spark, rows)
    manifest = write_token_files(documents, definition, token_folder(documents), length=16)
    found = sorted(read_token_files(manifest).collect(), key=lambda r: r["start"])
    own, start = WordTokens(definition), 0
    for row, (number, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = [*own.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (number, start, ids)
        start += len(ids)
    first = manifest.orderBy("part").first()
    file = open_file(first["file"])
    stream = np.concatenate([sequence(file, k)[0] for k in range(-(-first["n_ids"] // 16))])
    assert file.get_batch(0).num_rows <= BATCH_SEQUENCES
    assert stream[: first["n_ids"]].astype("<u4").tobytes() == b"".join(bytes(r["ids"]) for r in found)[: 4 * first["n_ids"]]
    assert write_token_files(documents.where("false"), definition, token_folder(documents)).count() == 0
