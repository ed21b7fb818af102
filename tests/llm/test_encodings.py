import os
import random
from zlib import crc32

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import chat_windows, piece_transducer, token_files


def folder():
    return os.environ["TOKENIZER_DIR"]


def odd_strings(count=3000, seed=1):
    """Made-up strings of letters, marks, many kinds of white space and control strings."""
    rng = random.Random(seed)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "▁", "é", "日", "😀", ".", ",", "'s", "12", "　", "<s>", "<|endoftext|>", "\x1c"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(count)] + [" " * n + "x" for n in range(40)]


def test_shortest_paths_are_the_models_own_encoding():
    path = os.path.join(folder(), "piece_bpe_32k.model")
    machine, library = piece_transducer.PieceTransducer(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in odd_strings():
        ids = machine.encode(text).tolist()
        assert ids == library.encode(text) and machine.decode(ids) == text.replace("▁", " ")


def test_words_are_spelled_together(monkeypatch):
    path = os.path.join(folder(), "piece_bpe_32k.model")
    machine, library = piece_transducer.PieceTransducer(path), sentencepiece.SentencePieceProcessor(model_file=path)
    one_by_one, search = [], machine.shortest_path
    monkeypatch.setattr(machine, "shortest_path", lambda text: one_by_one.append(text) or search(text))
    rng = random.Random(5)
    # made-up words, some with characters that no piece holds
    words = ["".join(rng.choices("etaoinshrdlu.'\n\0é日😀", [9] * 12 + [2] * 4 + [1] * 3, k=rng.randrange(1, 25))) for _ in range(20_000)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, len(words), 100)]
    assert [ids.tolist() for ids in machine.encode_all(texts)] == library.encode(texts)
    assert len(one_by_one) < len(words) / 2


def test_every_piece_at_a_place_is_an_arc():
    machine = piece_transducer.PieceTransducer(os.path.join(folder(), "piece_bpe_32k.model"))
    for text in filter(None, odd_strings(200)):
        ends = [n for n in range(1, len(text) + 1) if n == 1 or text[:n] in machine.numbers]
        assert machine._arcs(text, 0) == ends


def test_pieces_of_odd_documents(odd_docs, no_docs):
    path = os.path.join(folder(), "piece_bpe_32k.model")
    got = piece_transducer.encode_texts(odd_docs, path)
    assert got.count() == odd_docs.count() and got.where("not restored or n_pieces <> size(piece_ids)").count() == 0
    assert piece_transducer.encode_texts(no_docs, path).count() == 0


def test_words_encoded_apart_equal_whole_texts():
    path = os.path.join(folder(), "byte_bpe_50k.json")
    texts, library = odd_strings(seed=2), Tokenizer.from_file(path)
    for text, ids in zip(texts, token_files.WordEncoder(path).encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    encoder, sent = token_files.WordEncoder(path), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda *texts: sent.extend(texts) or whole(*texts))
    # made-up words, more of them than half a million
    texts = [" " + " ".join(f"{n:x}" for n in range(i, i + 60_000)) for i in range(0, 600_000, 60_000)]
    first = [ids.tolist() for text in texts for ids in encoder.encode([text])]
    sent.clear()
    assert [ids.tolist() for text in texts for ids in encoder.encode([text])] == first and not any(sent)


def test_token_files_hold_every_document_in_order(odd_docs, no_docs, tmp_path):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    got = token_files.read_token_files(token_files.write_token_files(odd_docs, path, f"{tmp_path}/odd")).collect()
    library, at = Tokenizer.from_file(path), 0
    for row, doc in zip(sorted(got), odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = library.encode(doc.text or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (doc.doc_id, at, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, path, f"{tmp_path}/none")).count() == 0


def test_chat_windows_give_every_turn_back_once(spark):
    said, rng = odd_strings(400, 3) + ["<|end|>\n", "<\\|x", "[\\\\/INST]"], random.Random(4)
    # made-up conversations: one of 700 turns, a lone system turn, nulls and a repeated turn
    rows = [(1, i, ("user", "assistant")[i % 2], rng.choice(said)) for i in range(700)] + [(2, 0, "system", "Be brief.")]
    rows += [(3, 0, "system", "Be kind."), (3, 1, "user", None), (3, 2, "assistant", "yes " * 300), (3, 3, None, "?"), (3, 3, None, "?")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("window", F.lit("x"))
    windows = chat_windows.chat_windows(turns, budget=100, history=30).cache()
    read = chat_windows.read_windows(windows).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3):
        told = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        assert [tuple(t) for w in read if w.conv_id == conv for t in w.turns] == told
        assert [t for w in read if w.conv_id == conv for t in w.learnt] == [t for role, t in told if role == "assistant"]
    assert windows.where("n_repeated > 0").count() > 10
    assert windows.where("conv_id = 3 and not startswith(text, '<|system|>')").count() == 0
    assert chat_windows.chat_windows(turns.limit(0)).count() == 0
