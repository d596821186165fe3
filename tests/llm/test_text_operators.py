"""Text operators on small tables: brute-force results, round trips, odd and empty rows.

All texts, labels and pages here are made up for the tests.
"""

import hashlib
import os
from collections import Counter
from itertools import product
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from serialstock.llm import (
    byte_bpe, decontamination, exact_dedup, html_content, labelled_pages, ngram_filter, quality, quote_links,
    sharding, simhash, toxicity,
)

WORDS = [a + b for a in ("ba", "ko", "mi", "te", "su", "ra") for b in ("lo", "ne", "vi", "dar", "po")]


def prose(seed, n=60):
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS, n).tolist()).capitalize() + "."


LONG = " ".join(prose(i, 400) for i in range(30))
TEXTS = [None, "", " \n", "word", "Two words", prose(1), prose(1).upper(), prose(1), prose(2),
         prose(3, 300), prose(3, 300) + " end", LONG, LONG + "!", LONG.lower(), "café 日本 \U0001f600"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, a repeated row, a null id, and columns named like the operators' own."""
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 5),
                                                                   (None, prose(9), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, recipe string, bits long")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.mark.parametrize("id_bits", [64, 2])  # with 2 bits, most chunks share an identifier
def test_exact_groups_equal_brute_force(docs, none, id_bits):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault((text or "").encode().lower(), []).append(i)
    found = by_id(exact_dedup.exact_duplicates(docs, id_bits))
    for text, ids in groups.items():
        for i in ids:
            assert found[i].keep_id == max(ids) and found[i].kept == (i == max(ids))
            assert found[i].group_size == len(ids) + (5 in ids)
            assert found[i].text_sha256 == hashlib.sha256(text).hexdigest()
    assert found[None].kept
    assert exact_dedup.exact_duplicates(none, id_bits).count() == 0


def test_dropping_copies_keeps_columns_and_null_ids(docs):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} >= {None, 2, 3, 4, 13}


def test_chunks_rejoin_and_meet_again_after_an_insertion():
    data = LONG.encode()
    chunks = exact_dedup.chunks_of(data)
    assert b"".join(chunks) == data and len(chunks) > 3
    assert len(set(chunks) & set(exact_dedup.chunks_of(b"new start " + data))) >= len(chunks) - 2


def test_simhash_components_equal_brute_force(docs, none):
    found = by_id(simhash.near_duplicates(docs))
    bits = {i: int(row.fingerprint, 16) for i, row in found.items() if i is not None}
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: row.component_id for i, row in found.items() if i is not None} == group
    assert bits[0] == bits[1] == bits[2] == 0
    assert simhash.near_duplicates(none).count() == 0


def test_links_cover_two_bits_by_steps(spark):
    values = spark.createDataFrame([(0,), (3,), (15,), (255,), (-1,)], "bits long")
    links = {tuple(sorted(r)) for r in simhash.close_links(values, 2).collect()}
    assert links == {(0, 3), (3, 15)}


def test_tokens_round_trip_and_equal_the_reference_encoder(docs, none):
    import tiktoken
    vocabulary = byte_bpe.default_vocabulary()
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, special_tokens={},
                                 mergeable_ranks={p: i for i, p in enumerate(vocabulary)})
    found = by_id(byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, vocabulary), vocabulary))
    for i, text in enumerate(TEXTS):
        assert bytes(found[i].decoded) == (text or "").encode()
        assert (np.frombuffer(found[i].tokens, "<u4").tolist()
                == encoding.encode_ordinary(text or ""))
    assert byte_bpe.encode_texts(none, vocabulary).count() == 0


def test_cuts_reach_the_smallest_capacity():
    draw = np.random.default_rng(0)
    for _ in range(30):
        sizes = draw.integers(0, 20, draw.integers(1, 9))
        shards = int(draw.integers(1, 5))

        def best(start, left):
            if left == 1:
                return sizes[start:].sum()
            return min(max(sizes[start:end].sum(), best(end, left - 1))
                       for end in range(start, len(sizes) + 1))

        ends = sharding.minimax_cuts(sizes, shards)
        assert ends[-1] == len(sizes) and len(ends) == shards
        assert max(part.sum() for part in np.split(sizes, ends[:-1])) == best(0, shards)


def test_shards_number_their_rows_and_keep_copies_together(docs, none):
    rows = sharding.shard_documents(docs, 4).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == len(TEXTS) + 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {row.doc_id: row.shard for row in rows}
    assert shard[0] == shard[1] and shard[5] == shard[7]
    assert by_id(sharding.shard_documents(docs, 4))[14].size == len(TEXTS[14].encode()) + 16
    assert sharding.shard_documents(none, 4).count() == 0


def test_language_scores_count_words_exactly_and_beat_them(docs, none):
    found = ngram_filter.language_scores(docs).collect()
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(TEXTS)}
    learned = [i for i in [*tokens, 5] if crc32(str(i).encode()) % 10]
    counts = Counter(t for i in learned for t in tokens[i]) + Counter(
        prose(9).lower().encode().split() + [b"\n"])
    total = counts.total()
    for row in found:
        if row.doc_id is None:
            continue
        own = tokens[row.doc_id]
        base = sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert row.train_tokens == total and row.held_out == (row.doc_id not in learned)
    assert ngram_filter.language_scores(none).count() == 0


def test_language_scores_use_word_order(spark):
    rows = [(i, " ".join(WORDS[(i + k) % 30] for k in range(200))) for i in range(100)]
    found = ngram_filter.language_scores(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("held_out").count() > 0
    assert found.where("score < base_score * 0.7").count() == 0
    assert found.where("score > base_score * 0.7").count() == len(rows)


def test_counts_are_found_again_to_a_factor_of_two():
    pairs = np.random.default_rng(1).integers(0, 2 ** 63, 2000).astype(np.uint64)
    n = np.arange(1, 2001, dtype=np.uint32)
    found = ngram_filter.counts_at(ngram_filter.levels_in(ngram_filter.filter_of(pairs, n), pairs))
    assert np.mean((found >= n / 2) & (found <= n * 2)) > 0.98


def test_a_single_pair_of_rare_words_counts_in_a_large_corpus(spark):
    common = spark.range(60).selectExpr("id doc_id", "repeat('ba ko mi te ', 25000) text")
    rare = spark.createDataFrame([(1001, "zorg quib")], common.schema)
    found = by_id(ngram_filter.language_scores(common.union(rare)))[1001]
    assert found.train_tokens > 5_000_000 and not found.held_out
    assert found.score > found.base_score + 2


def test_planted_items_are_found_and_clean_texts_left_alone(spark, none):
    item = "Which of the words stands in the middle of the long list? The answer is kodar mivi."
    rows = [(1, f"{prose(1, 200)} {item.upper()} {prose(2, 200)}"), (2, prose(1, 400)), (3, None),
            (4, ""), (5, f"{prose(4, 90)} {item}"), (6, item.split("?")[0] + prose(6))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, prose(50, 30)), (9, None), (10, "the")],
                                  "item_id long, text string")
    found = decontamination.contaminated_documents(texts, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (5, 7)}
    assert {r.doc_id for r in decontamination.drop_contaminated(texts, items).collect()} == {2, 3, 4, 6}
    assert decontamination.contaminated_documents(none, items).count() == 0
    assert decontamination.contaminated_documents(texts, items.limit(0)).count() == 0


def test_short_items_and_edited_answers_are_found_alike_with_one_index_or_several(spark, monkeypatch):
    question = "Which of the many words stands in the middle of this rather long list?"
    items = [(1, "kodar mivi quib"), (2, f"{question} The answer is bane."), (3, "zorg"),
             *((10 + i, prose(70 + i, 25)) for i in range(20))]
    rows = [(1, f"{prose(1, 90)} Kodar, mivi quib! {prose(2, 50)}"), (2, f"{prose(3, 80)} mivi kodar quib"),
            (3, f"{prose(4, 99)} {question} The answer was bane. {prose(5, 99)}"),
            (4, f"{question} {prose(6, 99)}"), (5, "zorg"), (6, f"{prose(8, 20_000)} {prose(72, 25)}"),
            *((20 + i, " ".join(prose(70 + i, 25).split()[i:])) for i in range(20))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = {tuple(row) for row in decontamination.contaminated_documents(texts, benchmark).collect()}
    assert {row[:2] for row in whole if row[0] < 20} == {(1, 1), (3, 2), (6, 12)}
    # Plain search: an item whose question and answer overlap with some stretch of a text.
    for doc_id, text in rows[6:]:
        words = decontamination.words_of(text)
        for item_id, item in items[3:]:
            near = decontamination.overlap(decontamination.words_of(item), words) >= 0.5
            assert ((doc_id, item_id) in {row[:2] for row in whole}) == near
    monkeypatch.setattr(decontamination, "INDEX_CHARACTERS", 700)
    assert {tuple(row) for row in decontamination.contaminated_documents(texts, benchmark).collect()} == whole
    kept = {row.doc_id for row in decontamination.drop_contaminated(texts, benchmark).collect()}
    assert kept == {row[0] for row in rows} - {row[0] for row in whole}


def _held_out_accuracy(scored, labels):
    truth = dict(map(tuple, labels.collect()))
    held = [row for row in scored.collect() if row.held_out and row.doc_id in truth]
    return np.mean([row.predicted == truth[row.doc_id] for row in held])


def test_quality_is_learned_from_positives_and_unlabelled_text(spark, docs, none):
    rows = [(i, prose(i, 80) if i % 4 else " ".join(w.upper() + "!!" for w in prose(i, 80).split()))
            for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600) if i % 7 < 4],
                                   "doc_id long, quality int")
    assert _held_out_accuracy(quality.quality_scores(texts, labels), labels) > 0.95
    assert quality.quality_scores(docs, labels.limit(0)).where("score < 1").count() == 0
    assert quality.quality_scores(none, labels).count() == 0


def test_toxic_words_are_found_with_their_places(spark, docs, none):
    rows = [(i, prose(i, 40) + (f" such zorg{WORDS[i % 30]}, really" if i % 5 == 0 else " fine"))
            for i in range(500)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)],
                                   "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(texts, labels)
    assert _held_out_accuracy(scored, labels) > 0.97
    row, text = by_id(scored)[10], rows[10][1]
    assert any(text[s.start:s.end].startswith("zorg") for s in row.spans)
    assert toxicity.toxicity_scores(docs, labels.limit(0)).where("score > 0").count() == 0
    assert toxicity.toxicity_scores(none, labels).count() == 0


def test_main_text_without_page_furniture(spark):
    page = ("<html><head><title>T</title></head><body><div class='site-header menu'><a href='/'>Home</a>"
            "</div><div class='cookie-banner'>We use cookies</div><div class='post'><h1>Fish &amp; chips"
            "</h1><p>First  <b>bold</b>\n text that is read by people<p>Second<script>x('</p>')</script>"
            " part of the long text</div><div class='comments'><div class='comment'>Nice!</div></div>"
            "<footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x")],
                                  "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in html_content.extract_text(pages).collect()}
    assert found[1].text == ("Fish & chips\nFirst bold text that is read by people\n"
                             "Second part of the long text")
    assert found[1].n_chars == len(found[1].text) and found[2].text == found[3].text == ""


@pytest.mark.parametrize("head", ["<head><title>T</title><meta charset=utf-8>",
                                  "<head><title>T</title><script>'<div>'</script></head>"])
def test_main_text_after_an_open_head_and_empty_drawings_with_formulas(head):
    page = (f"<html>{head}<body><div class='post'><h1>Sums</h1><p>First text read by people <svg a='>'/> and "
            "<math/>goes on<p>The well known formula <math class='x'><mi>a</mi><mo>=</mo><mn>2</mn>"
            "<annotation>a=2</annotation></math> is part of the long text</div></body></html>")
    for html in page, page.replace("<body>", ""):
        assert html_content.trained_model().text(html) == (
            "Sums\nFirst text read by people and goes on\n"
            "The well known formula a=2 is part of the long text")


def test_quotes_link_to_their_source_and_go(spark):
    rows = [(1, 0, "a", "Shall we meet?\nOr call"), (1, 1, "b", "A. wrote:\n> Shall we meet?\nYes"),
            (1, 2, "c", "> > Shall we  MEET?\n> Yes\nMe too"), (1, 3, "d", "> Or call\nCall"),
            (2, 0, "a", None), (2, 5, "b", "> unknown\n")]
    found = {(r.conv_id, r.turn): (r.reply_to, r.n_quotes, r.text) for r in quote_links.link_quotes(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {(1, 0): (None, 0, "Shall we meet?\nOr call"), (1, 1): (0, 1, "Yes"),
                     (1, 2): (1, 2, "Me too"), (1, 3): (0, 1, "Call"), (2, 0): (None, 0, ""),
                     (2, 5): (0, 0, "")}


def test_quotes_wrapped_anew_link_to_the_latest_earlier_message(spark):
    """The messages are made up for the test."""
    rows = [(1, 0, "One two three four. Five six\nseven eight."), (1, 1, "Other words"), (1, 1, "Other words"),
            (1, 2, "one two three\nfour. Five six seven eight."), (1, 3, "Nothing quoted"),
            (1, 4, "> One two three four. Five\n> six seven eight.\nRight"),
            (1, 5, "> > Other words\n> Five six\n> seven eight.\nSo"), (1, 6, "> Gone for good\n" + "long text " * 50_000),
            (1, 7, ">Other words\n>\n>Nothing quoted"), (None, 1, "> Other words"), (2, None, "x")]
    messages = spark.createDataFrame([(c, t, "a", text, 0, "x") for c, t, text in rows],
                                     "conv_id long, turn long, role string, text string, source long, level string")
    found = Counter((r.conv_id, r.turn, r.reply_to, r.n_quotes)
                    for r in quote_links.link_quotes(messages).collect())
    assert found == Counter([(1, 0, None, 0), (1, 1, 0, 0), (1, 1, 0, 0), (1, 2, 1, 0), (1, 3, 2, 0), (1, 4, 2, 1),
                             (1, 5, 2, 2), (1, 6, 5, 0), (1, 7, 3, 2), (None, 1, None, 0), (2, None, None, 0)])
    assert quote_links.link_quotes(messages.limit(0)).count() == 0


STORY = "Some words that tell the reader what came of it in the end, " * 4
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"


@pytest.mark.parametrize("page, text", [
    (f"<nav>{MENU}</nav><article><h1><a href='/t'>Storm</a></h1><ul><li><a href='1'>First</a></li><li><a href='2'>"
     f"Second</a></li></ul><p><a href='/l'>{STORY}</a></p></article>", f"Storm\nFirst\nSecond\n{STORY.strip()}"),
    (f"<div class='menu'>{MENU}</div><article><h1>Title</h1><p>Read this and <a class='ext ref' href='x'>a link</a>."
     "</p></article>", "Title\nRead this and a link."),
    ("<article><h1>Title</h1><!--><p>Shown text that is read.</p><!-- no --><p>More text of that kind.</p></article>",
     "Title\nShown text that is read.\nMore text of that kind."),
    (f"<article><h1>Title</h1><p>{STORY}</p></article><section><h2>3 Comments</h2><div><p>I liked this a lot.</p></div>"
     f"<div><p>{STORY}</p></div></section>", f"Title\n{STORY.strip()}"),
])
def test_main_text_on_layouts_of_other_pages(page, text):
    assert html_content.trained_model().text(f"<html><body>{page}<footer>(c) us</footer></body></html>") == text


def test_main_text_of_drawn_layouts_outside_training():
    kept = lost = added = 0
    for seed in range(5000, 5150):
        page = labelled_pages.Layout(seed).page()
        elements, blocks = html_content.parse(page)
        wanted = {" ".join("".join(t for e, t in block if elements[e].keep).split()) for block in blocks} - {""}
        found = set(html_content.trained_model().text(page).split("\n")) - {""}
        kept, lost, added = kept + len(wanted), lost + len(wanted - found), added + len(found - wanted)
    assert lost < 0.06 * kept and added < 0.06 * kept


def test_page_marginals_equal_a_full_enumeration():
    model = html_content.trained_model()
    elements, _ = html_content.parse("<body><div class='post'><h1>Sums</h1><p>Text <b class='x'>here</b></p></div>"
                                     "<ul><li><a class='y' href='/'>Home</a></li></ul></body>")
    real = [i for i, e in enumerate(elements) if not e.joined or i == 0]
    weight = {i: sum(model.weights.get(f, 0.0) for f in set(elements[i].features())) for i in real}
    totals = np.zeros((len(real), 2))
    for states in product((False, True), repeat=len(real)):
        state = dict(zip(real, states))
        value = np.exp(sum(weight[i] for i in real if state[i]))
        for i in real[1:]:
            parent = elements[i].parent
            while parent not in state:
                parent = elements[parent].parent
            value *= model.agree[state[parent], state[i]]
        for at, kept in enumerate(states):
            totals[at, int(kept)] += value
    belief, _ = model.pass_messages(elements)
    assert np.allclose(np.log(totals[:, 1] / totals[:, 0]), [belief[i] for i in real])


def test_pages_empty_repeated_and_very_long(spark):
    long_page = f"<article><h1>Title</h1>{f'<p>{STORY}</p>' * 5_000}</article>"
    pages = spark.createDataFrame([(1, "u", long_page), (1, "u", long_page)], "page_id long, url string, html string")
    assert [r.n_chars for r in html_content.extract_text(pages).collect()] == [5 + 5_000 * len(STORY)] * 2
    assert html_content.extract_text(pages.limit(0)).count() == 0


def test_toxic_chances_equal_a_full_enumeration():
    chain = toxicity.Chain(["zorg"])
    chain.weights, chain.plain, chain.steps = (np.array([3.0, 0.0]), np.array([-1.2]),
                                               np.array([[0.4, -0.7], [-0.3, 0.9]]))
    for places in ([2], [0, 3], [1, 2, 5]):
        own = np.full(6, chain.plain[0])
        own[places] += 3.0
        totals = np.zeros((6, 2))
        for states in product((0, 1), repeat=6):
            value = np.exp(own @ states + sum(chain.steps[a, b] for a, b in zip(states, states[1:])))
            totals[range(6), states] += value
        chances = totals[:, 1] / totals.sum(1)
        assert np.allclose(chain.marginals(np.array(places), own[places], 6), chances[places])


def test_trained_toxicity_judges_odd_texts_and_those_without_a_cue(spark, docs):
    rows = [(i, prose(i, 40) + (" such zorgbalo, really" if i % 5 == 0 else " fine")) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    odd = docs.select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    scored = [r for r in toxicity.toxicity_scores(texts.unionByName(odd), labels).collect()
              if r.doc_id is None or r.doc_id >= 1000]
    assert len(scored) == docs.count() and all(r.predicted == 0 for r in scored)
    assert {r.doc_id for r in scored if r.score == 0} == {1000, 1001, 1002}  # without a word


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark):
    item = "Which of the words stands in the middle of the long list? The answer is kodar mivi."
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(3)),
            (2, prose(2)), (3, item), (3, prose(4)), (None, item)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    once = [(1, prose(1)), (2, prose(2)), (None, prose(3)), (3, item), (3, prose(4))]
    assert Counter(map(tuple, exact_dedup.drop_exact_duplicates(texts).collect())) == Counter(once)
    once[1] = (1, prose(2))
    assert Counter(map(tuple, simhash.drop_near_duplicates(texts).collect())) == Counter(once)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    clean = decontamination.drop_contaminated(texts, items).collect()
    assert Counter(map(tuple, clean)) == Counter(row for row in rows if row[1] != item)


def test_pipeline_keeps_clean_documents_once(spark, small):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, small)
    kept = {row.doc_id for row in tokens.select("doc_id").collect()}
    assert 0 < len(kept) == tokens.count() < docs.count()
