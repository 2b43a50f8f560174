"""Personal data in texts: exact patterns, and what a conditional random field adds.

Four kinds have exact rules: e-mail and IP addresses, card numbers that pass
the Luhn check, and international phone numbers.  A linear chain over the
shapes of words, trained from a small labelled table, tags further contact
details that no pattern covers, such as local phone numbers or addresses
written with spaces.  Those come as kind ``contact``; exact spans stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from authlens.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone", "contact")

# Made-up examples; [square brackets] enclose personal data that is to be tagged.
LABELLED = """
call me at [(017) 555-7713] after noon
my number is [555-771-3020] so ring me
office phone [017 555 7713] or just write
tel [030/5551234] between nine and five
fax [(040) 555 99 12] is broken again
mobile: [0171-555-8812] thanks
reach her on [555.771.3020] tonight
Tel. [0555 771302] ask for the manager
write to [jane.roe @ example.com] for help
the fair of 2021-03-04 was moved
dated 2019-11-30 and signed
on 1999-12-31 at 23:59 it ended
send it to [max@localhost] today
my mail is [roe_77@example] as before
the phone rang at 12:30 and again at 14:45
version 2.0 of the license applies here
licensed under the terms 4.0 or later
in 1998 there were 1200 people and 35 cars
it costs $25.99 or 30 euros a month
see section 3.2.1 on page 117 for more
built on 2021-03-04 and shipped 2021-04-05
the score was 3-2 after 90 minutes
about 100,000 copies and 12% more than in 2019
order no. 48213 was sent on 05/06/2020
chapter 7 has 24 pages and 3 tables
token = "04dbebab91ab85687d33eeaaf9ac" was leaked
key = "9233A8ECF7C5B09FE594" and id 77
the id 550e8400-e29b-41d4-a716-446655440000 is random
a hash like 5d41402abc4b2a76b9719d911017c592 says little
route 66 and highway 101 meet in town
meet @ noon near the old station
we won 10 of 12 games @home
sha256 and md5 are names with digits
temperatures of -12.5 to +30 degrees
flight LH 1234 leaves from gate B12
room 4-117 is on floor 4 to the left
add 1/2 cup and 3/4 spoon of sugar
isbn 978-3-16-148410-0 is a book
"""

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TOLD = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")  # words that can belong to a contact detail
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_CUES = re.compile(r"(?i)^\W*(tel|phone|fax|mobile|call|number|mail|e-mail|write|contact|reach|ring|send|to|on|at|is|me)\W*$")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of e-mails, IPs, cards and phones, in order; linear in the text's length."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, 0, free))
        else:
            free = at + 1
        at = text.find("@", free)
    if _DIGIT.search(text):
        for m in _DOTTED.finditer(text):
            start, parts = m.start(), m.group().split(".")
            for i in range(0, len(parts) - 3, 4):
                four = parts[i : i + 4]
                end = start + sum(map(len, four)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                    found.append((start, 1, end))
                start = end + 1
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _features(words: list[str]) -> list[list[str]]:
    """Names of the features of each word: its shape, its neighbours' shapes, and cue words before it."""
    shape = [re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", w))) for w in words]
    out = []
    for i, w in enumerate(words):
        digits = sum(map(str.isdigit, w))
        left = shape[i - 1] if i else "<"
        right = shape[i + 1] if i + 1 < len(words) else ">"
        cue = any(_CUES.match(x) for x in words[max(0, i - 3) : i])
        size = "digits" + ("0" if not digits else "1-2" if digits < 3 else "3-5" if digits < 6 else "6-12" if digits < 13 else "13+")
        out.append(["shape " + shape[i], size, "left " + left, "right " + right, size + " cue" * cue, "at" if "@" in w else "no at"])
    return out


@dataclass
class Tagger:
    """Weights of a chain with the labels outside, begin and inside."""

    slots: dict[str, int]
    weight: np.ndarray
    move: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        return np.array([self.weight[[self.slots[f] for f in own if f in self.slots]].sum(0) for own in _features(words)])


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), length.max(), 3))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out, length


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(labelled: str = LABELLED, rounds: int = 200) -> Tagger:
    """Fit by gradient ascent on the log-likelihood of the labelled lines."""
    lines, labels = [], []
    for line in filter(None, labelled.splitlines()):
        plain, inside, flags = "", False, []
        for i, c in enumerate(line):
            opens = c == "[" and (i == 0 or line[i - 1] == " ")
            closes = inside and c == "]" and (i + 1 == len(line) or line[i + 1] == " ")
            if opens or closes:
                inside = opens
                begin = opens
                continue
            flags.append(2 * inside - (inside and begin))
            plain += c
            begin = False
        words = list(_WORD.finditer(plain))
        lines.append([w.group() for w in words])
        labels.append([1 if 1 in flags[w.start() : w.end()] else flags[w.start()] for w in words])
    named = [_features(words) for words in lines]
    slots = {f: i for i, f in enumerate(sorted({f for line in named for own in line for f in own}))}
    tagger = Tagger(slots, np.zeros((len(slots), 3)), np.zeros((3, 3)))
    tagger.move[0, 2] = -8.0  # nothing goes on that has not begun
    index = [np.array([[slots[f] for f in own] for own in line]) for line in named]
    truth, length = _padded([np.eye(3)[own] for own in labels])
    live = np.arange(truth.shape[1]) < length[:, None]
    pace, move_pace = np.full_like(tagger.weight, 1e-6), np.full((3, 3), 1e-6)
    flat = np.concatenate(index)
    for _ in range(rounds):
        emit, _ = _padded([tagger.weight[own].sum(1) for own in index])
        n, steps, _ = emit.shape
        ahead, back = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, steps):
            ahead[:, t] = _log_sum(ahead[:, t - 1][:, :, None] + tagger.move, 1) + emit[:, t]
        for t in range(steps - 2, -1, -1):
            step = _log_sum(tagger.move + (emit[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(live[:, t + 1][:, None], step, 0)
        both = ahead + back
        chance = np.exp(both - _log_sum(both, 2)[:, :, None])
        pair = ahead[:, :-1, :, None] + tagger.move + (emit + back)[:, 1:, None, :]
        pair = np.exp(pair - _log_sum(pair.reshape(n, steps - 1, 9), 2)[:, :, None, None]) * live[:, 1:, None, None]
        seen = np.einsum("nti,ntj->ij", truth[:, :-1] * live[:, 1:, None], truth[:, 1:])
        grad = np.zeros_like(tagger.weight)
        np.add.at(grad, flat, (truth - chance)[live][:, None, :])
        grad -= 0.1 * tagger.weight
        move_grad = seen - pair.sum((0, 1)) - 0.1 * tagger.move
        pace += grad**2
        move_pace += move_grad**2
        tagger.weight += 0.3 * grad / np.sqrt(pace)
        tagger.move += 0.3 * move_grad / np.sqrt(move_pace)
    return tagger


def decode(tagger: Tagger, runs: list[list[str]]) -> list[np.ndarray]:
    """Best labels of each run of words by Viterbi, all runs side by side."""
    if not runs:
        return []
    order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
    out: list = [None] * len(runs)
    for lo in range(0, len(order), 4096):
        part = order[lo : lo + 4096]
        emit, length = _padded([tagger.scores(runs[i]) for i in part])
        steps = emit.shape[1]
        best, came = emit[:, 0], np.zeros(emit.shape, dtype=np.int8)
        final = np.where((length == 1)[:, None], best, 0)
        for t in range(1, steps):
            way = best[:, :, None] + tagger.move
            came[:, t] = way.argmax(1)
            best = way.max(1) + emit[:, t]
            final = np.where((length == t + 1)[:, None], best, final)
        label = final.argmax(1)
        path = np.zeros((len(part), steps), dtype=np.int8)
        for t in range(steps - 1, -1, -1):
            inside = t < length
            path[inside, t] = label[inside]
            label = np.where(inside, came[np.arange(len(part)), t, label], label)
        for row, i in enumerate(part):
            out[i] = path[row, : length[row]]
    return out


def added_spans(texts: list[str], tagger: Tagger, exact: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """Tagged spans that overlap no exact one.

    A contact detail holds a digit or ``@``, so only words within three words
    of such a word are decoded; all others are outside by definition.
    """
    runs, places = [], []
    for i, text in enumerate(texts):
        run: list = []
        last = 0
        for told in [*_TOLD.finditer(text), None]:
            lead = list(_WORD.finditer(text, max(last, told.start() - 60), told.start()))[-3:] if told else []
            start = lead[0].start() if lead else told.start() if told else len(text) + 2
            if run and start > last + 1:  # words between: close the run with the one that follows it
                after = _WORD.search(text, last)
                run += [after] if after else []
                runs.append([w.group() for w in run])
                places.append((i, run))
                run = []
            if told:
                run += [*lead, told]
                last = told.end()
    found: list = [[] for _ in texts]
    for (i, run), labels in zip(places, decode(tagger, runs)):
        k = 0
        while k < len(run):
            j = k + 1
            if labels[k]:
                while j < len(run) and labels[j] == 2:
                    j += 1
                own = run[k:j]
                while own and not _TOLD.fullmatch(own[-1].group()):
                    own.pop()
                a, b = (own[0].start(), own[-1].end()) if own else (0, 0)
                b -= len(re.search(r"[^\w)]*\Z", texts[i][a:b]).group()) if own else 0
                if own and a < b and all(end <= a or b <= start for start, _, end in exact[i]):
                    found[i].append((a, 4, b))
            k = j
    return found


def find_personal_data(texts: list, tagger: Tagger) -> list:
    """Columns of :func:`personal_data` for a list of texts."""
    texts = [t or "" for t in texts]
    exact = [exact_spans(t) for t in texts]
    added = added_spans(texts, tagger, exact)
    say = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
    counts = [[sum(k == kind for _, k, _ in own) for own in exact] for kind in range(4)]
    digest = [hashlib.sha256(say(own).encode()).hexdigest() for own in exact]
    return [*counts, digest, [say(sorted(a + b)) for a, b in zip(exact, added)]]


def personal_data(docs: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """Personal data of every row of ``docs``.

    ``n_email, n_ip, n_card, n_phone`` count the exact spans and ``base_sha256``
    digests them; ``spans`` lists exact and tagged ones as ``kind:start:end``
    (code points, end exclusive), by start.  Null text is empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(labelled))
    return map_texts(
        docs,
        lambda texts: (None, find_personal_data(texts, sent.value)),
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    )
