"""Training-data operators against plain Python on small tables made up for the tests.

The tables hold null and empty texts, repeated rows, ties, very long texts and extra columns
whose names clash with those the operators use themselves.
"""

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickgem.llm import bit_sliced_topk, byte_bpe, language_id, lattice_lm, near_dedup, page_text, quality_rules, source_mixing, substring_dedup, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size int, key string, `_text` string, id string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts, source=lambda i: "ab"[i % 2]):
    rows = [(i, t, None, source(i), None, 1, "k", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)  # the last row is repeated


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    base = [draw.choices(WORDS, k=draw.randint(20, 150)) for _ in range(30)]
    passage = draw.choices(WORDS, k=60)
    made = [" ".join(x) for x in base]
    for x in base:
        near = list(x)
        near[draw.randrange(len(x))] = "edited"
        made += [" ".join(near).upper(), " ".join(x[:10] + passage + x[10:])]
    return [None, "", " \n\t", "one", "one two", "ONE two", "a b " * 3000, "ü é 日本", *made, made[0], "last text"]


def words(text, lower=False):
    found = (text or "").encode()
    return (found.lower() if lower else found).split()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).cache()


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        own = words(text, lower=True)
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_short_texts_at_the_limit_are_linked_whatever_their_estimate(spark):
    # Three of four shingles are shared, but far fewer than three of four registers.
    texts = [" ".join(f"{i}{c}" for c in letters) for i in (4493, 8769) for letters in ("abcdefgh", "abcdefg")]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_rows_without_an_id_are_never_dropped(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in near_dedup.drop_near_duplicates(docs).collect()) == ["1", "None", "None"]


def test_repeated_passages_match_all_windows(docs, texts):
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    seen = Counter(tuple(own[i:i + 35]) for _, t in rows for own in [words(t)] for i in range(len(own) - 34))
    want = set()
    for number, t in rows:
        own = words(t)
        gone = set()
        for i in range(len(own) - 34):
            if seen[tuple(own[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        want.add((number, len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    found = substring_dedup.remove_repeats(docs, keep=["doc_id"]).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == want
    assert any(n for _, _, n, _ in want)


@pytest.mark.parametrize("size,most", [(3, 2), (20, 70), (11, 5000)])
def test_top_k_matches_sorting(spark, size, most):
    draw = np.random.default_rng(size)
    vectors = draw.integers(-most, most + 1, (150, size))
    vectors[20:60] = vectors[20]  # many equal scores at the boundary
    rows = [(i, (v / 64).tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1020, [None] * size, "x"), (1040, [float("nan")] * size, "x"), (1060, [float("inf")] * size, "x"), rows[0]]
    found = bit_sliced_topk.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string"), F.col("id") % 20 == 0, 20)
    want = set()
    for q in range(0, 150, 20):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(150), -score)) if i != q][:20]
        want |= {(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want


def test_top_k_deals_out_queries_and_index_without_broadcasts(spark, monkeypatch):
    # Blocks of about 20 vectors, several in each shard, and parts of about 20 queries.
    for name, value in {"BLOCK_VALUES": 100, "SHARDS": 3, "LEAST_QUERIES": 20}.items():
        monkeypatch.setattr(bit_sliced_topk, name, value)
    vectors = np.random.default_rng(1).integers(-9, 10, (200, 5))
    rows = [(i, (v / 64).tolist()) for i, v in enumerate(vectors)]
    found = bit_sliced_topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 4 == 0, 7)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    want = set()
    for q in range(0, 200, 4):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(200), -score)) if i != q][:7]
        want |= {(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want


def test_bpe_matches_the_tokenizer_library_and_decodes(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = byte_bpe.ByteBpe.from_file(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKEN, mergeable_ranks=model.ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, path, keep=["doc_id"], decoded="at_once"), path).collect():
        text = texts[r.doc_id] or ""
        assert r.at_once == r.decoded
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    draw = random.Random(1)
    odd = ["a" * 4000, "aab" * 700, "".join(draw.choices("thaneriou", k=20000)), "  x  y \n\n z", "<|endoftext|>", "don't 'S", "x\x1c y\x85 z"]
    assert [np.frombuffer(x, "<u4").tolist() for x in model.encode(odd)] == [library.encode_ordinary(x) for x in odd]


def test_token_counts_match_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path, keep=["doc_id"]).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))
    counter = token_counts.TokenCounter(open(path, encoding="utf-8").read())
    odd = ["a <|endoftext|> b<|endoftext|>c", "  two  spaces ", "x" * 9000]
    assert counter.count(odd) == [len(library.encode(t, add_special_tokens=False)) for t in odd]


def test_language_is_right_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_id.identify_language(docs.where(held_out), language_id.train_profiles(docs.where(~held_out)), keep=["lang"])
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("12 !?", "de"), ("", None), ("and the " * 200_000, None)], "text string, lang string")
    found = language_id.identify_language(docs, language_id.train_profiles(docs), keep=["text"]).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found)
    untrained = language_id.identify_language(docs, language_id.train_profiles(docs.where("false")))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_counts_of_a_text():
    counts = dict(zip(quality_rules.COUNTS, quality_rules.measure("a b c a b c\né #|\n\né #|\n".encode())))
    assert counts == {"n_words": 10, "word_chars": 12, "n_symbols": 4, "n_dup_lines": 1, "n_repeat_words": 6, "n_lines": 3, "n_capitals": 0, "n_marks": 2}


def test_cutoffs_reject_bad_documents_and_need_evidence(spark):
    counts = spark.range(6000).selectExpr("id as doc_id", "100L as n_words", "500L as word_chars", "if(id % 6 = 0, 300L, 5L) as n_symbols",
                                          "0L as n_dup_lines", "0L as n_repeat_words", "1L as n_lines", "0L as n_capitals", "0L as n_marks")
    labels = counts.selectExpr("doc_id", "if(n_symbols > 5, 0, 1) as quality")
    judged = quality_rules.judge(counts, labels, F.lit(True))
    assert judged.where("passed").count() == 5000 and judged.where("passed and n_symbols > 5").count() == 0
    assert quality_rules.judge(counts, labels.limit(50), F.lit(True)).where("not passed").count() == 0


def test_eighty_good_labels_are_enough_for_a_cutoff(spark):
    counts = spark.range(110).selectExpr("id as doc_id", "2000L as n_words", "9000L as word_chars", "if(id < 30, 3000L, 5L) as n_symbols",
                                         "0L as n_dup_lines", "0L as n_repeat_words", "1L as n_lines", "0L as n_capitals", "0L as n_marks")
    labels = counts.selectExpr("doc_id", "if(n_symbols > 5, 0, 1) as quality")
    passed = lambda labels: {r.doc_id for r in quality_rules.judge(counts, labels, F.lit(True)).where("passed").collect()}
    assert passed(labels) == set(range(30, 110))
    assert passed(labels.where("doc_id < 109")) == set(range(110))


def test_binomial_bound():
    assert quality_rules.within_risk(0, 300, 0.01, 0.05)  # 0.99 ** 300 = 0.049
    assert not quality_rules.within_risk(0, 297, 0.01, 0.05)  # 0.99 ** 297 = 0.0505


def test_lattice_adds_up_all_segmentations():
    space = lattice_lm.SPACE
    pieces = {space: 0.2, b"a": 0.3, b"b": 0.1, b"ab": 0.25, space + b"a": 0.15}
    lattice = lattice_lm.Lattice({k: np.log(v) for k, v in pieces.items()})
    assert np.exp(lattice.score(b"ab")) == pytest.approx(0.2 * 0.3 * 0.1 + 0.2 * 0.25 + 0.15 * 0.1)
    counts = Counter()
    lattice.share_out(b"ab", 2, counts)
    assert sum(len(k) * n for k, n in counts.items()) == pytest.approx(2 * len(space + b"ab"))


def test_words_weighed_together_match_single_ones(texts):
    lattice = lattice_lm.Lattice.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counted = Counter(w for t in texts for w in words(t, lower=True)[:50])
    own = [*counted, b"x" * 300, "\u65e5\u672c\u8a9e".encode(), bytes(range(128, 160))]
    times = np.arange(1, len(own) + 1)
    scores, counts = lattice.weigh(own, times)
    assert scores == pytest.approx([lattice.score(w) for w in own])
    expected = dict.fromkeys(lattice.weights, 0.0)
    for word, n in zip(own, times):
        lattice.share_out(word, n, expected)
    assert counts == pytest.approx(np.array(list(expected.values())), abs=1e-9)


def test_learning_settles_at_a_better_model(spark):
    pieces = {lattice_lm.SPACE: 0.3, b"a": 0.3, b"b": 0.3, b"ab": 0.05, lattice_lm.SPACE + b"ab": 0.05}
    lattice = lattice_lm.Lattice({k: np.log(v) for k, v in pieces.items()})
    counted = spark.createDataFrame([(bytearray(b"ab"), 90_000), (bytearray(b"b"), 10_000), (bytearray(b"a"), 0)], "word binary, n long")
    once, before = lattice_lm.learn_once(counted, lattice)
    settled, means = lattice_lm.learn_weights(counted, lattice), lambda m: 0.9 * m.score(b"ab") + 0.1 * m.score(b"b")
    assert before == pytest.approx(means(lattice))
    assert means(lattice) < means(once) < means(settled)
    assert lattice_lm.learn_once(counted, settled)[0].score(b"ab") - settled.score(b"ab") < 2 * lattice_lm.LEAST_GAIN


def test_frequent_words_are_those_with_the_highest_counts(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 50)
    counted = spark.range(400).selectExpr("cast(cast(id as string) as binary) word", "id n")
    found = sorted(r.n for r in lattice_lm.frequent_words(counted).collect())
    assert 0 < len(found) <= 50 and found == list(range(found[0], 400))


def test_document_scores_match_plain_counts(docs, texts, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 100)  # so that most words take the join
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    learnt = [words(t, lower=True) for i, t in rows if i % 3]
    counts = Counter(w for own in learnt for w in own)
    total, kinds = sum(counts.values()) + len(learnt), len(counts) + 1
    found = lattice_lm.score_documents(docs, path, F.col("doc_id") % 3 != 0, keep=["doc_id"]).collect()
    assert len(found) == len(rows)
    for r in found:
        own = [counts[w] for w in words(texts[r.doc_id], lower=True)] + [len(learnt)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((c + 1) / (total + kinds + 1)) for c in own))
        assert r.score < 0


PAGES = [
    ("<p>a<b>b</b>c<br>d<p>e &amp; f", "abc d e & f"),
    ("<body class='has-sidebar'><div class='sidebar'>x</div><article><header><h1>T</h1></header><p>one<p>two<ul><li>a<li>b</ul>"
     "<section class='comments'>no</section></article><footer>f</footer>", "T one two a b"),
    ("<main>text</main><div class='comment'><article>reply</article></div>", "text"),
    ("<script>var a='<p>x</p>'</script><!-- <p>y --><form>z</form><p title='a>b'>w", "w"),
    ("a < b <3", "a < b <3"), ("", ""), (None, ""), ("<!-- open", ""), ("<nav>menu", ""),
]


def test_main_text_of_single_pages(spark):
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://h{i}.example/", html, "x") for i, (html, _) in enumerate(PAGES)], "page_id int, url string, html string, text string")
    assert {r.page_id: r[1] for r in page_text.main_text(pages, keep=["page_id"]).collect()} == {i: text for i, (_, text) in enumerate(PAGES)}


def test_deeply_nested_page_takes_linear_time(spark):
    # Malformed pages, made up for this test: elements that are never closed, ends without a start.
    seconds = []
    for depth in (5_000, 50_000):
        start = time.process_time()
        page = page_text.Page("<div>" * depth + "<li>deep</section>" * depth)
        assert len(page.contents()) == depth + 2 and page.text({0}) == " ".join(["deep"] * depth)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 40 * seconds[0]  # ten times the length; a hundredfold if time grew with the square
    pages = spark.createDataFrame([("http://deep.example/", "<div>" * 20_000 + "deep")] * 10, "url string, html string")
    assert [r.text for r in page_text.main_text(pages).collect()] == ["deep"] * 10


def test_contents_that_a_site_repeats_are_removed(spark):
    html = "<div class='top'>Our shop</div><div class='body'>story {0} with its own words {0}</div><div class='end'>Call us</div>"
    pages = spark.createDataFrame([(i, "https://shop.example/p", html.format(i)) for i in range(20)], "page_id int, url string, html string")
    assert {r[1] for r in page_text.main_text(pages, keep=["page_id"]).collect()} == {f"story {i} with its own words {i}" for i in range(20)}


def test_copied_pages_and_rare_contents_keep_their_text(spark):
    html = "<div class='top'>Our shop</div><div class='path'>{1}</div><div class='body'>{0}</div>"
    pages = [("copies", html.format("story", "way"), "Our shop way story")] * 10
    pages += [("mostly", html.format("copied story", "way"), "way copied story")] * 60
    pages += [("mostly", html.format(f"story {i}", f"way {i}"), f"way {i} story {i}") for i in range(12)]
    # Most pages of this site hold the same body, which says nothing of the others.
    pages += [("gone", html.format("not found", f"way {i}"), f"way {i}") for i in range(40)]
    pages += [("gone", html.format(f"story {i}", f"way {i}"), f"way {i} story {i}") for i in range(10)]
    table = spark.createDataFrame([(f"https://{host}.example/", page, text) for host, page, text in pages], "url string, html string, expected string")
    assert page_text.main_text(table, keep=["expected"]).where("text <> expected").collect() == []


def test_notices_inside_articles_are_removed_and_copied_articles_kept(spark):
    html = "<p>visit {0}</p><main><div class='x7'>Support us</div><article><h2>{1}</h2><div>{2}</div></article></main>"
    pages = [("news", html.format(i, f"title {i}", f"story {i}"), f"visit {i} title {i} story {i}") for i in range(20)]
    # The same article under texts that differ from visit to visit.
    pages += [("copies", html.format(i, "title", "story"), f"visit {i} Support us title story") for i in range(20)]
    table = spark.createDataFrame([(f"https://{host}.example/", page, text) for host, page, text in pages], "url string, html string, expected string")
    assert page_text.main_text(table, keep=["expected"]).where("text <> expected").collect() == []


def test_mix_meets_targets(spark, texts):
    draw = random.Random(2)
    made = [" ".join(draw.choices(WORDS, k=draw.randint(1, 80))) for _ in range(3000)]
    docs = table(spark, [None, "", *made], source=lambda i: (None, "a", "b", "c", "c", "c", "c", "c")[i % 8])
    found = source_mixing.mix(docs, keep=["doc_id", "source"]).toPandas()
    assert len(found) == 3003 and found.copies.between(0, 3).all()
    by = found.assign(taken=found["size"] * found.copies).groupby("source", dropna=False).agg(size=("size", "sum"), told=("source_size", "max"), target=("target", "max"), taken=("taken", "sum"))
    total = by["size"].sum()
    assert (by["size"] == by.told).all() and by.target.sum() == pytest.approx(total)
    assert (by.target <= 3 * by["size"] + 1e-6).all() and (abs(by.taken - by.target) <= 2).all()
    again = source_mixing.mix(docs.repartition(3), keep=["doc_id", "source"]).toPandas()
    assert sorted(zip(found.doc_id, found.copies)) == sorted(zip(again.doc_id, again.copies))
    taken = source_mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == found.copies.sum()


def test_empty_tables(spark, docs):
    none, path = docs.where("false"), os.environ["TOKENIZER_DIR"]
    assert near_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert source_mixing.mix(none).count() == 0
    assert quality_rules.text_counts(none).count() == 0
    assert byte_bpe.encode(none, f"{path}/byte_bpe_multi_50k.tiktoken").count() == 0
    assert token_counts.count_tokens(none, f"{path}/byte_bpe_50k.json").count() == 0
    assert lattice_lm.score_documents(none, f"{path}/piece_bpe_32k.model", F.lit(True)).count() == 0
    assert page_text.main_text(none.select("doc_id", F.col("text").alias("url"), F.col("text").alias("html"))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bit_sliced_topk.top_k(vectors, F.lit(True), 5).count() == 0


def test_pipeline_keeps_what_each_stage_decides(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(300).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir).cache()
        assert after.columns == docs.columns and 0 < after.count()
        docs = after
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert ids.count() == docs.count() and ids.where("n_tokens = 0").count() == 0
