"""Source divergence against plain counting on small tables with odd rows. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from authlens.llm import divergence
from authlens.llm.divergence import source_divergence

SCHEMA = "lang string, source string, text string, value int, rank string"


def _plain(rows, least, top):
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = set()
    for lang in found:
        kept = [t for t, n in found[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def rates(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        all_, each = rates(sum(groups.values(), Counter())), {s: rates(c) for s, c in groups.items()}
        for s, p in each.items():
            far = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode(), o) for o, q in each.items() if o != s)
            own = sorted((all_[t] - p[t], t.encode(), t) for t in kept if groups[s][t] and p[t] > all_[t])[:top]
            for part, ranked in (("pair", far), ("term", own)):
                out |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(ranked, 1)}
    return out


def test_divergence_equals_plain_counting(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "The", "éa", "É", "x1y", "漢字", "a_b", "zu", "ende", "fin"]
    rows = [(rng.choice(["en", "de", None, ""]), f"s{rng.randint(0, 6)}", " ".join(rng.choices(words, k=rng.randint(0, 9)))) for _ in range(300)]
    rows += [("en", None, None), ("fr", "only", "alone"), ("en", "mute", "12 !"), ("en", "s1", "the " * 5000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    want = _plain(rows, 3, 4)
    assert {tuple(r) for r in source_divergence(docs, 3, 4).collect()} == want
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", 2)  # many cells give the same sums
    monkeypatch.setattr(divergence, "TERM_BLOCK", 3)
    assert {tuple(r) for r in source_divergence(docs, 3, 4).collect()} == want
    assert source_divergence(docs.limit(0)).count() == 0
