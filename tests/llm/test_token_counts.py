import json
import os
import random
import unicodedata

from journey_attribution.llm import token_counts


def greedy(word, vocabulary):
    """Pieces of a word by trying every length, longest first; 1 for a word with an unknown part."""
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), None)
        if size is None:
            return 1
        word, n = word[size:], n + 1
    return n


def test_counter_against_plain_search():
    rng = random.Random(6)
    for _ in range(60):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        counter = token_counts.PieceCounter(vocabulary)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            assert counter.count(word) == greedy(word, vocabulary), (vocabulary, word)


def test_texts_with_a_public_vocabulary(documents, prose):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    vocabulary, letters = set(json.loads(tokenizer)["model"]["vocab"]), token_counts.byte_letters()
    vocabulary = {v.replace("</w>", "\n") for v in vocabulary}
    texts = [prose(40, 1), "It's 12 o'clock!!\n", "ÉTÉ 日本", "", None, "x" * 3000, "  "]

    def pieces(text):
        words = token_counts.WORDS.findall(unicodedata.normalize("NFC", text or "").lower())
        return sum(greedy("".join(letters[b] for b in w.encode()) + "\n", vocabulary) for w in words)

    rows = token_counts.with_token_counts(documents([*enumerate(texts), (0, texts[0])]), tokenizer).collect()
    assert len(rows) == len(texts) + 1
    assert all(r.n_tokens == pieces(texts[r.doc_id]) for r in rows)
    assert token_counts.with_token_counts(documents([]), tokenizer).count() == 0
