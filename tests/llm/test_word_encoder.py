"""The word memory of the token writer."""

import string

import numpy as np
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from trialscope.llm.tokens import WordEncoder


def _tokenizer_file(folder: str) -> str:
    letters = string.ascii_lowercase + "é,.!<|>\x01"
    pieces = [*letters, *(c + "</w>" for c in letters), "th", "the</w>"]
    model = models.BPE({p: i for i, p in enumerate(pieces)}, [("t", "h"), ("th", "e</w>")], end_of_word_suffix="</w>")
    tokenizer = Tokenizer(model)
    tokenizer.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[\p{L}]+|[^\s\p{L}]+"), "removed", invert=True)
    tokenizer.add_special_tokens([AddedToken("<|end|>", normalized=False)])
    tokenizer.save(f"{folder}/tokenizer.json")
    return f"{folder}/tokenizer.json"


def test_remembered_words_give_the_ids_of_whole_texts(scratch):
    encoder = WordEncoder(_tokenizer_file(scratch))
    texts = ["The end, the END. of it", "It <|end|> is", "It <|End|> is", "Été the! a,b c.. , \x01 a\x01b", "é The", ""]
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)] == expected


def test_words_that_differ_in_capitals_are_encoded_once(scratch):
    encoder = WordEncoder(_tokenizer_file(scratch))
    encoder.encode(["The end the END", "tHe End"])
    assert sorted(encoder.known) == [b"end", b"the"]
