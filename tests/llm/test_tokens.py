"""Round trips through token files.  All texts here are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyarrow.fs import FileSelector

from kilowave.llm import tokens


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


TEXTS = ["a  b\n c\n\nd \t e ", "Don't stop!? it's fine, isn't it", None, "", " ", " naïve naïveж über²5 x_y ", "<|endoftext|> end<|endoftext|>",
         "word " * 40_000, "日本語 テキスト 🙂 🙂", "one two three", "one two three", "x" * 5000, "\r\n\x0b\x0c   thin"]


def encoded(vocabulary: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids + [2]


def test_files_return_the_ids_of_every_document_in_order(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "FILE_CHARS", 50_000)
    rows = [(i * 7 % len(TEXTS), t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "again", "x")]
    files = tokens.write(spark.createDataFrame(rows, "doc_id long, text string, start string"), vocabulary, 2)
    assert files.count() > 1
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want, start = [], 0
    for doc_id, text, _ in ordered:
        ids = encoded(vocabulary, text)
        want.append((doc_id, start, ids))
        start += len(ids)
    got = [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in tokens.read(files).orderBy("start").collect()]
    assert got == want


def test_one_document_is_found_by_its_id(spark, vocabulary):
    rows = [(i, f"text number {i}") for i in range(300)]
    file = tokens.write(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, 2).first()["file"]
    opened = tokens.TokenFile(file)
    assert [ids.tolist() for ids in opened.find(123)] == [encoded(vocabulary, "text number 123")]
    assert opened.find(1000) == []


def test_a_changed_dictionary_is_refused(spark, vocabulary):
    file = tokens.write(spark.createDataFrame([(1, "text")], "doc_id long, text string"), vocabulary, 2).first()["file"]
    fs, folder = tokens.opened(file.rpartition("/")[0])
    name = next(f.path for f in fs.get_file_info(FileSelector(folder)) if f.path.endswith(".dictionary"))
    with fs.open_output_stream(name) as out:
        out.write(b"something else")
    with pytest.raises(ValueError, match="dictionary"):
        tokens.TokenFile(file)


def test_no_documents_give_no_files(spark, vocabulary):
    files = tokens.write(spark.createDataFrame([], "doc_id long, text string"), vocabulary, 2)
    assert files.count() == 0 and tokens.read(files).count() == 0
