"""The table of words that outlives blocks of documents."""

import os

import pyarrow as pa

from triagekit.llm import word_tokens


def test_words_keep_their_ids_when_the_table_fills_up(tokenizers, monkeypatch):
    monkeypatch.setattr(word_tokens, "KEPT_WORDS", 4)
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    table, model = word_tokens.WordTable(path), word_tokens.load_tokenizer(path)
    for words in (["one", "two"], ["two", "unwritable", "one"], ["<|endoftext|>", "Été", "three", "two"], [], ["three", "one"]):
        ids, first = table.ids_of(pa.array(words, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [model.encode(w, add_special_tokens=False).ids for w in words]
