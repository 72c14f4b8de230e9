"""Words encoded apart against whole texts. All texts are made up."""

import os
import random

from tokenizers import Tokenizer

from solarframe.llm import tokens
from solarframe.llm.tokens import WordTokenizer


def test_marks_behind_other_marks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    ends = ["\u2019", "\u201d", "\u00bb", "\U0001f600", "\u0928\u0940", "\u0958", "\u0130", "e\u0301", "'", "'s", "7", "\u00b2", "\u00e9", "*", "<"]
    tails = [",", ".", "!", "),", "...", "?!", ""]
    texts = [f"say hello{end}{tail} again" for end in ends for tail in tails]
    texts += ["".join(rng.choices(["J", "j", "A", "\u030c", "\u0301", "\u0323", "\u0345", "\u3000", "\u00a0", " ", "\n", ".", "\u212b", "\uac00", "\u1161"], k=12)) for _ in range(3000)]
    texts += ["".join(rng.choices([*ends, *tails, " ", "a", "B"], k=30)) for _ in range(2000)]
    whole = Tokenizer.from_file(path)
    expected = [whole.encode(x, add_special_tokens=False).ids for x in texts]
    found = [memoryview(x).cast("I").tolist() for x in WordTokenizer(path).encode(texts)]
    assert found == expected


def test_forgotten_words(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    monkeypatch.setattr(tokens, "ENCODED_TOGETHER", 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    whole, words = Tokenizer.from_file(path), WordTokenizer(path)
    for _ in range(50):
        text = " ".join(f"w{rng.randrange(40)}{rng.choice(['', '.', '!'])}" for _ in range(8))
        assert memoryview(words.encode([text])[0]).cast("I").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(words.known) + len(words.before) < 50


def test_marks_behind_a_word_are_remembered_apart():
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words.encode(["ends, ends. ends! Ends?! été, été."])
    assert {x.decode() for x in words.known} == {"ends", "été", ",", ".", "!", "?!"}
