"""Search, mixing, URL and page operators on small made-up rows."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storefeed.llm import html_content, mixing, queries, url_rules, vector_search


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_CELL", 60)
    monkeypatch.setattr(vector_search, "QUERIES_PER_CELL", 10)
    monkeypatch.setattr(vector_search, "BLOCK", 4)
    draw = np.random.default_rng(1)
    rows = [(k, draw.normal(0, 0.2 + (k % 7) / 5, 12).round(1).tolist()) for k in range(300)]
    rows += [(300 + k, rows[k][1]) for k in range(20)]  # ties
    odd = [(None, rows[0][1]), (900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (950, [])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, id string")
    vectors = vector_search.quantised(table, "vec_id", "embedding")
    got = sorted(map(tuple, vector_search.top_k(vectors.where("id % 50 = 0"), vectors, 5)
                     .select("query_id", "rank", "vec_id", "score").collect()))
    values = {k: np.floor(256 * np.array(v)).astype(int) for k, v in rows} | {950: np.zeros(12, int)}
    want = []
    for q in (k for k in values if k % 50 == 0):
        scored = sorted((-int(values[q] @ v), k) for k, v in values.items() if k != q)[:5]
        want += [(q, rank, k, -score) for rank, (score, k) in enumerate(scored, 1)]
    assert got == sorted(want)
    assert vector_search.top_k(vectors.limit(0), vectors).count() == 0


def test_bounds_spare_most_products_of_clustered_vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 200, (12, 64))
    rows = np.floor(centres[draw.integers(0, 12, 4000)] + draw.normal(0, 20, (4000, 64))).astype(np.int64)
    ids = draw.permutation(4000)
    at, row, score, products = vector_search.best_in_block(rows[:300], ids[:300], rows, ids, 5)
    exact = rows[:300] @ rows.T
    for q in range(300):
        best = sorted((-exact[q, r], ids[r]) for r in range(4000) if r != q)[:5]
        assert [(-s, ids[r]) for s, r in zip(score[at == q], row[at == q])] == best
    assert products < 0.5 * exact.size


def test_top_k_equals_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
        want = sorted(db.sql(queries.VECTOR_TOP_K_SQL).fetchall())
    assert sorted(map(tuple, queries.vector_top_k(spark, folder).collect())) == want


def test_raked_shares_meet_their_targets(spark):
    rows = [(k, "word " * (1 + k % 9) + (" | " if k % 5 == 0 else ""), ["big", "big", "big", "small"][k % 4],
             None if k % 11 == 0 else "xy"[k % 2], "clash") for k in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, None, None, None, None), (None, "", "big", "x", None)],
                                 "doc_id long, text string, source string, lang string, topic string")
    found = mixing.mixed(docs, targets={"source": {"big": 0.6, "small": 0.4}}, keep=0.4).toPandas()
    assert len(found) == docs.count() and found.probability.between(0, 1).all()
    expected = found.n_tokens * found.probability
    assert expected[found.source == "small"].sum() / expected.sum() == pytest.approx(0.4, abs=0.01)
    assert expected.sum() / found.n_tokens.sum() == pytest.approx(0.4, abs=0.01)
    kept = found[found.sampled]
    assert kept.n_tokens[kept.source == "small"].sum() / kept.n_tokens.sum() == pytest.approx(0.4, abs=0.06)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_raking_equals_plain_loop(spark):
    draw = np.random.default_rng(4)
    cells = [(f"s{a}", f"l{b}", f"t{c}", int(draw.integers(1, 900)) * (9 if a == 0 else 1))
             for a in range(5) for b in range(3) for c in range(2)]
    got = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), tolerance=1e-4)
    got = {tuple(r)[:3]: r.probability for r in got.collect()}
    tokens = np.array([c[3] for c in cells], float).reshape(5, 3, 2)
    aims, keep = [], 1.0
    for axis in range(3):
        size = tokens.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        aim = np.where(size > size.mean(), size.mean() * (size / size.mean()) ** 0.7, size)
        aims.append(aim / aim.sum())
        keep = min(keep, (size / tokens.sum() / aims[-1]).min())
    kept = tokens * keep
    for _ in range(400):
        for axis, aim in enumerate(aims):
            kept *= aim * keep * tokens.sum() / kept.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        kept = np.minimum(kept, tokens)
    assert [got[c[:3]] for c in cells] == pytest.approx((kept / tokens).ravel().tolist(), abs=0.01)


RULES = [("allow", "com/"), ("block", "site.com/en/"), ("allow", "www.site.com/en/")]


def test_longest_stated_rule_wins(spark):
    urls = {"http://A.com/x": ("a.com", "/x", "com/", "allow"), "https://site.com/en/1?q": ("site.com", "/en/1", "site.com/en/", "block"),
            "x://m.www.site.com/en/#a": ("m.www.site.com", "/en/", "www.site.com/en/", "allow"),
            "http://notsite.com/en/": ("notsite.com", "/en/", "com/", "allow"), "http://a.com": ("a.com", "", None, "allow"),
            "no scheme/x": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(k, u, "clash", "clash") for k, u in enumerate(urls)], "page_id long, url string, host string, known string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_decide_the_rest(spark):
    """Labelled pages under /spam/ are blocked; the lesson holds for hosts without a rule."""
    stated = [("block", "a.com/spam/"), ("allow", "a.com/news/")]
    urls = [f"http://a.com/{'spam' if k % 2 else 'news'}/{k}" for k in range(100)] + ["http://b.org/spam/7", "http://b.org/news/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, stated).collect()}
    assert (got[100], got[101]) == ((None, "block"), (None, "allow"))


def test_rules_are_mined_for_every_common_token(spark):
    """Forty sections of one labelled site; each one's lesson holds for a site without a rule."""
    verdicts = {f"part{chr(97 + k // 8)}{chr(97 + k % 8)}": ("allow", "block")[k % 2] for k in range(40)}
    stated = [(verdict, f"a.com/{part}/") for part, verdict in verdicts.items()]
    urls = [f"http://a.com/{part}/{k}" for part in verdicts for k in range(5)] + [f"http://b.org/{part}/1" for part in verdicts]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.path.split("/")[1]: r.verdict for r in url_rules.judge_urls(pages, stated).where("host = 'b.org'").collect()}
    assert got == verdicts


def test_mined_rules_equal_brute_force(spark):
    """Made-up baskets; blocked when all of a to e are there, and now and then by chance."""
    from itertools import chain, combinations

    draw = np.random.default_rng(9)
    rows = []
    for k in range(1_500):
        own = [t for t in "abcdefg" if draw.random() < 0.8]
        rows.append((own, "block" if set("abcde") <= set(own) or draw.random() < 0.02 else "allow"))
    table = spark.createDataFrame(rows + [(["a"], None)], "tokens array<string>, verdict string")
    numbers, rules = url_rules.mine_rules(table, min_support=0.01, min_confidence=0.9)
    names = {number: token for token, number in numbers.items()}
    sure = {}
    for own in map(frozenset, chain.from_iterable(combinations("abcdefg", size) for size in range(1, 8))):
        told = [verdict for tokens, verdict in rows if own <= set(tokens)]
        for verdict in ("allow", "block"):
            if (agree := told.count(verdict)) >= 0.01 * len(rows) and agree >= 0.9 * len(told):
                sure[own, verdict] = agree / len(told)
    want = {(*key, round(c, 9)) for key, c in sure.items()
            if not any(part < key[0] and verdict == key[1] and other >= c for (part, verdict), other in sure.items())}
    assert {(frozenset(names[t] for t in tokens), verdict, round(c, 9)) for tokens, verdict, c in rules} == want
    assert (frozenset("abcde"), "block", 1.0) in want


def test_main_text_leaves_out_what_is_not_article(spark):
    html = """<html><head><title>t</title><script>if (a<b) "</p>"</script></head><body class="has-sidebar"><header>h</header>
      <nav><ul><li>menu</ul></nav><div id="cookie-notice">ok?</div><article><h1>Big &amp; small</h1><p>One <b>two<br>three
      <p>&lt;four&gt; <!-- no --> five</p><form>mail</form></article><section class="comments"><p>first!</p></section>
      <aside>see also</aside><footer>&copy;</footer></body></html>"""
    assert html_content.main_text(html) == "Big & small\nOne two three\n<four> five"
    assert [html_content.main_text(x) for x in (None, "", "plain\n text", "<p>a<![x]]>b", "<")] == ["", "", "plain text", "ab", "<"]


@pytest.mark.parametrize("html,text", [
    ("<header>Site</header><article><header><h1>Title</h1></header><p>a</article>", "Title\na"),
    ('<div class="page-header">Site</div><article><div class="article-header">Title</div>a</article>', "Title\na"),
    ('<article>a<section class="related work">b</section><div class="related">c</div><div class="related-posts">d</div></article>',
     "a\nb"),
    ("<div>" * 10_000 + "deep" + "</div>" * 10_000, "deep"),
    ("<b>x<p>" * 20_000, "\n".join("x" * 20_000)),
])
def test_headlines_stay_and_depth_does_not_matter(html, text):
    """Made-up pages."""
    assert html_content.main_text(html) == text
    assert len(html_content.outer_places([html, html + "<p>1", html + "<p>22", html + "<p>333"])) <= 20_001


def test_heaviest_match_in_order():
    draw = np.random.default_rng(5)
    for _ in range(300):
        positions = draw.permutation(7)[:draw.integers(0, 8)].tolist()
        items = [(p, int(draw.integers(1, 9)), k) for k, p in enumerate(positions)]
        subsets = [[items[i] for i in range(len(items)) if mask >> i & 1] for mask in range(2 ** len(items))]
        want = max(sum(w for _, w, _ in part) for part in subsets if [p for p, *_ in part] == sorted(p for p, *_ in part))
        total, keys = html_content.heaviest_in_order(items)
        assert total == want == sum(w for _, w, k in items if k in keys)
        assert [positions[k] for k in sorted(keys)] == sorted(positions[k] for k in keys)


def test_constant_blocks_of_a_host_are_template(spark):
    def page(k):
        return (f"<body><div class=top><p>Join our club today</p></div><div class=text><h2>Title {k}</h2>"
                f"<p>Story {k} " + f"w{k} " * 20 + "</p><p>Shared closing line</p></div></body>")

    rows = [(k, "http://h.com/%d" % k, page(k)) for k in range(12)] + [(50, "http://one.com/", page(0)), (51, None, page(1)), (52, "x", None)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in html_content.extract(pages).collect()}
    assert got[3].split("\n")[0] == "Title 3" and got[3].endswith("Shared closing line")
    assert got[50].startswith("Join our club today\nTitle 0") and got[52] == ""
    assert html_content.extract(pages.limit(0)).count() == 0


def test_templates_of_rare_page_types_and_copied_pages(spark):
    """One page in twenty is of another type; the other host is mostly copies of one page."""
    def page(k, kind, note):
        return f"<body><div class={kind}><p>{note}</p><div class=text><h2>Title {k}</h2><p>Story {k} " + f"w{k} " * 20 + "</p></div></div></body>"

    rows = [(k, "http://big.com/%d" % k, page(k, "rare", "Rate this recipe") if k % 20 == 0 else page(k, "usual", "Join our club"))
            for k in range(200)]
    rows += [(k, "http://copies.com/%d" % k, page(max(k, 495), "usual", "Join our club")) for k in range(300, 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert all(r.text.startswith("Title") for r in html_content.extract(pages).collect())


def test_pipeline_stages_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    extra = docs.limit(3).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit("12 34")})
    docs, columns = docs.union(docs.limit(5)).union(extra).cache(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == columns and 0 < kept.count() < docs.count() + (name == "decontamination"), name
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_documents_stay_where_no_language_is_labelled(spark):
    texts = ["plain words", "漢字", "12 34", None]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(0, "plain words", None), (1, "漢字", None)]
