"""Corpus operators on small tables with odd rows. All texts are made up."""

import random

from pyspark.sql import functions as F

from authlens.llm import fingerprints, secrets
from authlens.llm import near_duplicates as near
from authlens.llm.decontamination import leaked_items
from authlens.llm.lines import drop_repeated_lines
from authlens.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, source string, n long"


def _text(rng, words):
    return " ".join("".join(rng.choices("abdegiklmnorstu", k=rng.randint(3, 8))) for _ in range(words))


def test_near_duplicates_link_copies_and_leave_others(spark):
    rng = random.Random(1)
    base = _text(rng, 200)
    edited = base.replace(base.split()[100], "changed")
    rows = [(5, base), (3, base.upper()), (9, edited), (7, _text(rng, 200)), (1, None), (2, ""), (4, "one two"), (6, "One  two"), (None, base)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {5: (3, False), 3: (3, True), 9: (3, False), 7: (7, True), 1: (1, True), 2: (2, True), 4: (4, True), 6: (4, False), None: (None, True)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_keep_the_first(spark):
    rng = random.Random(2)
    line, other = _text(rng, 30), _text(rng, 30)
    near = line.replace(line.split()[28], "changed")
    rows = [(1, f"{line}\nshort"), (2, f"{other}\n{line}\nshort"), (3, near), (4, None), (5, ""), (5, other)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], SCHEMA)
    got = sorted(((r.doc_id, r.text, r.n_removed, r.n) for r in drop_repeated_lines(docs).collect()), key=str)
    want = [(1, f"{line}\nshort", 0, 1), (2, f"{other}\nshort", 1, 1), (3, "", 1, 1), (4, None, 0, 1), (5, "", 0, 1), (5, "", 1, 1)]
    assert got == sorted(want, key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_without_spaces_are_compared_whole(spark):
    rng = random.Random(6)
    sign = lambda n: "".join(rng.choices("abcdefghijkmnpqrstuvwxyz0123456789", k=n))
    links = [f"https://www.example.org/{sign(60)}" for _ in range(5)]
    han = ["今天我们一起来看看这个地方的" + "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(40)) for _ in range(5)]
    long = sign(300)
    texts = [*links, *han, long, long[:-1] + "#", long[150:] + long[:150], links[0].upper()]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    gone = {r.doc_id for r in drop_repeated_lines(docs).where("n_removed > 0").collect()}
    assert gone == {11, 12, 13}


def test_lines_of_many_groups_with_much_in_common(spark):
    rng = random.Random(7)
    common, texts = _text(rng, 62), []
    for _ in range(60):
        own = _text(rng, 8)
        texts += [f"{common} {own} {_text(rng, 6)}" for _ in range(2)]
    rng.shuffle(texts)
    parts = [{t[i : i + 12] for i in range(len(t) - 11)} for t in texts]
    first = list(range(len(texts)))
    for i, p in enumerate(parts):
        for j, q in enumerate(parts[:i]):
            if len(p & q) >= 0.75 * len(p | q):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    kept = {r.doc_id for r in drop_repeated_lines(docs).where("n_removed = 0").collect()}
    assert 30 < len(set(first)) < 110 and kept == set(first)


def test_short_items_with_replaced_words_are_found(spark):
    rng = random.Random(8)
    for size, replaced in ((8, 1), (15, 3)):
        items, docs = [], []
        for i in range(400):
            words = _text(rng, size).split()
            items.append((i, " ".join(words)))
            for k in rng.sample(range(size), replaced):
                words[k] = "changed"
            docs.append((i, f"{_text(rng, 20)} {' '.join(words)} {_text(rng, 20)}", None, 1))
        found = leaked_items(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
        assert found.where("doc_id = item_id").count() >= 0.98 * len(items)


def test_fingerprints_estimate_and_merge(spark):
    rng = random.Random(3)
    a, b, c = (_text(rng, 600) for _ in range(3))
    df = spark.createDataFrame([(f"{a} {b}", f"{b} {c}", None)], "x string, y string, z string")
    x, y, z = (fingerprints.sketch(F.col(n)) for n in "xyz")
    row = df.select(
        fingerprints.resemblance(x, y), fingerprints.containment(x, y), fingerprints.distinct_shingles(x),
        fingerprints.resemblance(x, x), fingerprints.resemblance(z, z), fingerprints.resemblance(x, z),
    ).first()
    assert abs(row[0] - 1 / 3) < 0.15 and abs(row[1] - 0.5) < 0.2 and abs(row[2] / 1196 - 1) < 0.3
    assert tuple(row)[3:] == (1.0, 1.0, 0.0)
    parts = df.select(F.lit(1).alias("g"), x.alias("sketch")).union(df.select(F.lit(1), y))
    whole = df.select(fingerprints.merge(x, y)).first()[0]
    assert fingerprints.merge_groups(parts, "g").first().sketch == whole


def test_secrets_are_told_from_long_words(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        key = "".join(rng.choices("0123456789abcdef", k=32))  # a made-up credential
        long_word = "".join(rng.choices("aeinorst", k=20))
        rows.append((i, f"see {long_word} and token = \"{key}\" here" if i % 3 == 0 else f"see {long_word} here", None, 1))
    docs = spark.createDataFrame([*rows, (1000, None, None, 1), (1001, "", None, 1)], SCHEMA)
    found = secrets.candidates(docs)
    labelled = secrets.label_by_name(found).where("doc_id < 150")
    got = {r.doc_id for r in secrets.find_secrets(docs, labelled, ["see", "here"]).collect()}
    assert got == {i for i in range(300) if i % 3 == 0}


def test_every_long_run_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    text = 'see {"access_token_value":"ghp_0123456789abcdefXYZ","id":"short","api_key":"AKfedcba9876543210"} end'
    docs = spark.createDataFrame([(1, text, None, 1), (2, "key: 0123456789abcdef", None, 1)], SCHEMA)
    got = {(r.doc_id, r.finding): r.before for r in secrets.candidates(docs).collect()}
    assert got == {
        (1, "access_token_value"): 'see {"',
        (1, "ghp_0123456789abcdefXYZ"): 'access_token_value":"',
        (1, "AKfedcba9876543210"): 'ghp_0123456789abcdefXYZ","id":"short","api_key":"',
        (2, "0123456789abcdef"): "key: ",
    }


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    """Groups around the threshold, with buckets cut into many blocks."""
    monkeypatch.setattr(near, "BLOCK", 16)
    rng = random.Random(11)
    texts = []
    for _ in range(4):
        base = _text(rng, 120).split()
        for _ in range(90):
            words = list(base)
            for k in rng.sample(range(120), rng.randint(0, 5)):
                words[k] = f"w{rng.randint(0, 999)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    first = list(range(len(texts)))
    for i, p in enumerate(sets):
        for j in range(i):
            if first[i] != first[j] and 100 * len(p & sets[j]) >= 75 * len(p | sets[j]):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), f) for i, f in enumerate(first)}


def test_repeated_lines_with_clashing_columns(spark):
    line = "this line stands in two documents"
    docs = spark.createDataFrame([(1, line, 7, 8, 9), (2, line, 7, 8, 9)], "doc_id long, text string, row long, n_removed int, gone long")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "row", "gone", "n_lines", "n_removed"]
    assert sorted(map(tuple, got.collect())) == [(1, line, 7, 9, 1, 0), (2, "", 7, 9, 1, 1)]
