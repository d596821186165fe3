"""Similar texts, vector codes and fill-in-the-middle texts against plain one-at-a-time versions.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from serialstock.llm import fill_middle, shingle_join, vector_codes

WORDS = [a + b for a in ("ba", "ko", "mi", "te", "su", "ra") for b in ("lo", "ne", "vi", "dar", "po")]


def prose(seed, n=60):
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(n)]


def edited(words, seed, edits):
    draw, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def word_shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    size = min(4, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def linked_by_hand(texts):
    """Smallest place reachable from each text by links of 85 percent or more."""
    sets, least = [word_shingles(text) for text in texts], list(range(len(texts)))
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    return [(len(s), smallest) for s, smallest in zip(sets, least)]


def test_similar_texts_equal_all_pairs(spark):
    base, passage = prose(1, 150), prose(2, 60)
    chain = [edited(base, seed, seed % 5) for seed in range(60)]
    sharing = [prose(100 + i, 60) + passage + prose(200 + i, 60) for i in range(40)]
    texts = [None, "", "\n ", "One", "one", "one two", *(" ".join(w) for w in chain + sharing),
             " ".join(sharing[3]).upper(), " ".join(base[:140]), " ".join(prose(5, 30_000))]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, n int")
    found = {row.doc_id: (row.n_shingles, row.component_id)
             for row in shingle_join.similar_texts(docs).collect()}
    assert [found[i] for i in range(len(texts))] == linked_by_hand(texts)


def test_frequent_shingles_are_dealt_over_tasks_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "frequent_places", lambda docs, size: shingle_join.np.full(
        2**shingle_join.TABLE_BITS // 8, 255, shingle_join.np.uint8))
    texts = [" ".join(edited(prose(i % 3, 120), i, i % 4)) for i in range(45)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in shingle_join.similar_texts(docs).collect()}
    assert [found[i] for i in range(45)] == [least for _, least in linked_by_hand(texts)]


def test_near_copies_with_many_shingles_of_their_own_are_not_compared(spark, monkeypatch):
    compared, similar = [], shingle_join._similar

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(shingle_join, "_similar", counted)
    texts = [" ".join(edited(prose(9, 200), seed, 8)) for seed in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in shingle_join.similar_texts(docs).collect()}
    assert [found[i] for i in range(60)] == [least for _, least in linked_by_hand(texts)]
    assert sum(compared) == 0


def test_similar_texts_with_null_and_repeated_ids(spark):
    text = " ".join(prose(3))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, "alone here"), (8, None)],
                                 "doc_id long, text string")
    rows = sorted(map(tuple, shingle_join.similar_texts(docs).collect()), key=str)
    assert rows == [(7, 57, 7), (7, 57, 7), (8, 0, 8), (None, 1, None), (None, 57, 7)]
    assert shingle_join.similar_texts(docs.limit(0)).collect() == []


def coded_by_hand(rows):
    """Code, error and label error of each kept (vec_id, vector, label), in plain Python."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    step = len(rows[0][1]) // 8
    parts = [[[math.floor(4096 * x) for x in v[i * step:i * step + step]] for _, v, _ in rows]
             for i in range(8)]
    first = {vec_id: place for place, (vec_id, _, _) in reversed(list(enumerate(rows)))}
    codes, errors = [""] * len(rows), [0] * len(rows)
    for part in parts:
        book = [part[first[vec_id]] for vec_id in sorted(first)[:16]]

        def nearest(p):
            return min((sum((a - b) ** 2 for a, b in zip(p, entry)), i) for i, entry in enumerate(book))

        for _ in range(6):
            own = [nearest(p)[1] for p in part]
            for i in set(own):
                members = [p for p, o in zip(part, own) if o == i]
                book[i] = [sum(column) // len(members) for column in zip(*members)]
        for place, p in enumerate(part):
            error, entry = nearest(p)
            codes[place] += f"{entry:02x}"
            errors[place] += error
    return sorted(((r[0], code, error, sum(e for e, other in zip(errors, rows) if other[2] == r[2]))
                   for r, code, error in zip(rows, codes, errors)), key=str)


@pytest.mark.parametrize("large", [0.0, 1e17])  # large components don't fit 64-bit arithmetic
def test_vector_codes_equal_plain_arithmetic(spark, monkeypatch, large):
    monkeypatch.setattr(vector_codes, "CHUNK", 700)  # several chunks
    draw = random.Random(4)
    rows = [(i, [draw.choice((-0.5, 0.0, 0.7)) + draw.gauss(0, 0.1) for _ in range(16)], i % 3 or None)
            for i in range(150)]
    rows += [rows[5], (500, None, 1), (501, [math.nan] * 16, 1), (502, [None] + [0.1] * 15, 1)]
    rows += [(-1, [large + 0.3] * 16, 2), (600, [-math.inf] + [0.0] * 15, 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows],
                                    "vec_id long, embedding array<double>, label int, code string")
    found = vector_codes.vector_codes(vectors).collect()
    assert len({row.codebooks_sha256 for row in found}) == 1
    assert sorted((tuple(row)[:4] for row in found), key=str) == coded_by_hand(rows)


def test_vectors_of_other_lengths_have_no_code(spark):
    rows = [(1, [1.0] * 16, 1), (2, [1.0] * 3, 1), (None, [1.0] * 16, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: row.code for row in vector_codes.vector_codes(vectors).collect()}
    assert found == {1: "00" * 8, 2: None, None: "00" * 8}
    assert vector_codes.vector_codes(vectors.limit(0)).collect() == []


def rearranged_by_hand(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("together", [1, 3, 400])
def test_cuts_fall_between_code_points(together):
    draw = random.Random(together)
    texts = ["".join(draw.choices("ab é日\U0001f600<PSM>\0", k=draw.choice([0, 1, 2, 7, 8, 9, 60])))
             for _ in range(400)]
    for i in range(0, len(texts), together):
        some = texts[i:i + together]
        batch = pa.array(["before", *some], pa.large_string())[1:]
        columns = fill_middle.rearranged(list(range(i, i + len(some))), batch)
        found = [(*row[:4], row[4].decode()) for row in zip(*(c.to_pylist() for c in columns))]
        assert found == [rearranged_by_hand(i + j, text) for j, text in enumerate(some)]


def test_rearranged_texts_are_restored(spark):
    texts = [None, "", "<", "a<S", "P>b", "has <M> inside", "é" * 50_000] + [" ".join(prose(i)) for i in range(99)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(50, texts[50], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_middle.fill_in_middle(docs)
    back = found.select("doc_id", fill_middle.restored("output", "form").alias("text")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((i, text or "") for i, text, _ in rows), key=str)
    assert {row.form for row in found.collect()} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).collect() == []
