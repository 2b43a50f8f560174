"""Text operators against the libraries, plain patterns and brute force. All texts are made up."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from authlens.llm import decontamination, languages, packing, personal, tokens, toxicity
from authlens.llm.near_duplicates import shingle_sets

ODD = ["", None, " ", "\n\n", "a", "it's  'll  ''s we're\r\n", "<|endoftext|>x<|endoftext|>", "é 漢字 🙂 ٣²", "=" * 5000, "a\x1cb　c"]


def _random_texts(n, seed=1):
    rng = random.Random(seed)
    parts = ["'s", "'re", "'", " ", "  ", "\n", "a", "the", "9", "é", "²", "!", "<|endoftext|>", "🙂", "\t", "ll", "_", "\x00"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def spec():
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_and_ids_equal_the_library(spec):
    texts = ODD + _random_texts(5000)
    want = [e.ids for e in Tokenizer.from_str(spec).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert tokens.count_tokens(texts, spec).tolist() == [len(w) for w in want]
    encoder = packing.Encoder(spec)
    assert [np.frombuffer(encoder.encode(t), np.uint32).tolist() for t in texts] == want


@pytest.mark.parametrize("gap", [" " * 3_000_000, "\n" * 1_000_000, " \n" * 200_000, " " * 99_999])
def test_long_white_space_is_encoded_like_the_library(spec, gap):
    text = f"before{gap}after <|endoftext|>"
    want = Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.Encoder(spec).encode(text), np.uint32).tolist() == want


@pytest.mark.parametrize("low, high", [(1, 1024), (1, 60), (500, 700), (600, 1024)])
def test_packing_places_every_piece_without_gaps(low, high):
    lengths = np.random.default_rng(3).integers(low, high + 1, 3000).tolist()
    place, offset = packing.pack(lengths, 1024)
    end = {}
    for k, at, n in sorted(zip(place, offset, lengths)):
        assert at == end.get(k, 0)
        end[k] = at + n
    assert max(end.values()) <= 1024
    if low == 1:
        assert len(end) <= -(-sum(lengths) // 1024) * 1.005 + 1


def test_exact_personal_data_equals_plain_patterns():
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def plain(text):
        found = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                double = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
                luhn = sum(d // 10 + d % 10 for d in double) % 10 == 0
                size = len(digits)
                ok = (True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else 0, 14 <= size <= 19 and luhn, 10 <= size <= 15)
                if ok[kind]:
                    found.append((m.start(), kind, m.end()))
        return sorted(found)

    rng = random.Random(2)
    parts = ["1", "23", "456", "0", "@", "a", ".", "b-", "+", "-", " ", "(", ")", "é", "1.2", "4111111111111111", "a@b.c"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 16)))
        assert personal.exact_spans(text) == plain(text), text


def test_tagger_adds_contacts_and_leaves_other_numbers():
    text = "call (030) 555-1234 now. Version 2.0 sold 1200 copies at 12:30"
    tagger = personal.train()
    spans = personal.find_personal_data([text, None, ""], tagger)[-1]
    assert "contact:5:19" in spans[0] and spans[1:] == ["", ""]


def test_mixed_languages_and_texts_without_letters():
    samples = {"aa": "kala mino tusa " * 200, "bb": "schrund pfelz grimt " * 200}
    table = []
    for text in samples.values():
        grams, _ = languages._grams([text])
        count = np.bincount(grams, minlength=languages.BUCKETS) + 0.5
        table.append(np.log(count / count.sum()))
    shares = languages.mixtures([samples["aa"][:1500] + samples["bb"][:500], samples["bb"], None, "", "12 !"], np.array(table, np.float32))
    assert 0.6 < shares[0, 0] < 0.9 and shares[0].min() > 0.1
    assert shares[1].argmax() == 1 and shares[1, 0] == 0 and not shares[2:].any()


def test_toxic_words_are_learned_and_located():
    rng = random.Random(4)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(300)]
    texts, labels = [], []
    for i in range(600):
        own = rng.choices(words, k=40)
        if i % 4 == 0:
            own[7] = own[20] = "grubnik"
        texts.append(" ".join(own))
        labels.append(int(i % 4 == 0))
    chain = toxicity.fit_chain(texts[:400], np.array(labels[:400]))
    _, found, chance = toxicity.word_chances(texts[400:] + ["", None], chain)
    tagged = [chance[a:b].max(initial=0) > 0.5 for a, b in zip(found.bounds, found.bounds[1:])]
    assert tagged == [bool(y) for y in labels[400:]] + [False, False]


def test_edit_distance_and_edited_items():
    def table(a, b):
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return min(row)

    rng = random.Random(5)
    for _ in range(500):
        a, b = (np.array(rng.choices(range(4), k=rng.randint(1, 12)), np.uint64) for _ in range(2))
        assert decontamination.least_edits(a, b)[0] == table(a.tolist(), b.tolist())
    voice = [f"{x}{y}" for x in "bdfgklmnprst" for y in ("ala", "emo", "iru", "ost", "unk")]
    items = [" ".join(rng.choices(voice, k=rng.randint(14, 50))) for _ in range(60)]
    index = decontamination.Items(list(range(60)), items, 4)
    texts = []
    for item in items:
        words = item.split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "zzz"
        texts.append(" ".join([*rng.choices(voice, k=40), *words, *rng.choices(voice, k=40)]))
    rows, columns = decontamination.find_items(texts + [" ".join(rng.choices(voice, k=200)), None, ""], index, 0.2)
    assert len(set(zip(rows, columns[0])) & {(i, i) for i in range(60)}) >= 59
    assert max(rows) < 60


def test_shingle_sets_of_short_and_odd_texts():
    sets = shingle_sets(["A b  c", "a\tB c", None, "", "one two three four five six", "one two three four five"])
    assert [len(s) for s in sets] == [1, 1, 0, 0, 2, 1]
    assert sets[0].tolist() == sets[1].tolist()


def test_toxicity_learns_from_all_clean_documents():
    rng = random.Random(9)
    early, late = (["".join(rng.choices(letters, k=6)) for _ in range(50)] for letters in ("abcdefgh", "mnopqrst"))
    texts = [" ".join(rng.choices(early, k=2500)) for _ in range(70)] + [" ".join(rng.choices(late, k=2500)) for _ in range(10)]
    bad = [" ".join([*rng.choices(early, k=20), "vuxwyz", *rng.choices(early, k=20)]) for _ in range(40)]
    chain = toxicity.fit_chain(bad + texts, np.array([1] * len(bad) + [0] * len(texts)), rounds=2)
    assert (chain.weight[toxicity.features([" ".join(late)])[2]] != 0).mean() > 0.5
