"""Quality rules, the quality classifier and main-text extraction, on made-up texts and pages."""

import random

import pytest

from promptledger.llm import page_wrappers, quality_rules, rule_ensemble, staging, text_statistics


def test_counts_match_plain_python(spark):
    staging.prepare(spark)
    texts = [None, "", "a\nb\na\n\n\n", "é | é $$ 1!\n" * 4, "w " * 12, "one two three four five six one two three four five"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in text_statistics.text_statistics(frame, ["doc_id"]).collect():
        text = texts[row.doc_id] or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.n_distinct_words == len(set(words))


def test_lines_of_documents_that_share_a_batch(spark):
    staging.prepare(spark)
    texts = ["a\na", "a\na", "", "b\n", None, "\n\nb\nc\nb", "a", "a\n \na\na\n"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = {r.doc_id: (r.n_lines, r.n_dup_lines) for r in text_statistics.text_statistics(frame, ["doc_id"]).collect()}
    assert found == {0: (2, 1), 1: (2, 1), 2: (0, 0), 3: (1, 0), 4: (0, 0), 5: (3, 1), 6: (1, 0), 7: (3, 2)}


def test_binomial_bound():
    assert quality_rules.binomial_cdf(0, 310, 0.02) == pytest.approx(0.98**310)
    assert quality_rules.binomial_cdf(3, 10, 0.5) == pytest.approx(176 / 1024)
    assert quality_rules.binomial_cdf(10, 10, 0.1) == 1.0


def labelled_texts(count=1500):
    """Invented good sentences and, one in five, texts full of symbols."""
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(count):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(12, 60))]
        good = i % 5 > 0
        texts.append((i, " ".join(words if good else [w + "$#" for w in words]), "en" if i % 3 else None))
        labels.append((i, int(good)))
    return texts, labels


@pytest.fixture(scope="module")
def corpus(spark):
    staging.prepare(spark)
    texts, labels = labelled_texts()
    odd = [(9000, None, "en"), (9001, "", "fr"), (9002, "short text", "en")]
    documents = spark.createDataFrame(texts + odd, "doc_id bigint, text string, lang string")
    return documents, spark.createDataFrame(labels + [(9000, None)], "doc_id bigint, quality int"), dict(labels)


def test_certified_rules_catch_bad_texts_only(corpus):
    documents, labels, known = corpus
    rows = quality_rules.apply_quality_rules(documents, labels).collect()
    assert len(rows) == documents.count()
    assert all(r.kept == bool(known[r.doc_id]) for r in rows if r.doc_id in known)
    assert not any(r.kept for r in rows if r.doc_id >= 9000)


def test_rules_of_a_stratum_together_keep_to_the_limit(spark):
    """Each rule alone would lose few good documents, but all of them together more than allowed."""
    staging.prepare(spark)

    def labelled(seed):
        rng, rows = random.Random(seed), []
        for i in range(12_000):
            good = i % 3 > 0
            measures = [0.02] * len(quality_rules.RULES)
            if rng.random() < (0.05 if good else 0.9):
                measures[rng.randrange(len(measures))] = rng.choice([0.3, 0.6, 0.9])
            rows.append((i, "ab"[i % 2], good, *measures))
        return rows

    schema = "doc_id bigint, stratum string, good boolean, " + ", ".join(f"{r} double" for r in quality_rules.RULES)
    found = {r.of: r for r in quality_rules.certified_cutoffs(spark.createDataFrame(labelled(1), schema)).collect()}
    lost, caught = {"a": 0, "b": 0}, 0
    for _, stratum, good, *values in labelled(2):
        cutoffs, looser = (found[stratum].cutoffs, found[stratum].looser) if stratum in found else ([None] * 5, 0)
        hit = any(c is not None and v > c + (1 - c) * looser / 10 for c, v in zip(cutoffs, values))
        lost[stratum] += hit and good
        caught += hit and not good
    assert all(n <= 0.02 * 4000 for n in lost.values()) and caught > 500


def test_too_few_labels_certify_nothing(corpus):
    documents, labels, known = corpus
    rows = quality_rules.apply_quality_rules(documents, labels.where("doc_id < 100")).collect()
    assert all(r.kept for r in rows if r.doc_id in known)


def test_classifier_on_held_out_texts(corpus):
    documents, labels, known = corpus
    rows = rule_ensemble.score_documents(documents, labels).withColumn("held_out", rule_ensemble.held_out()).collect()
    held = [r for r in rows if r.held_out and r.doc_id in known]
    assert sum((r.score >= 0.3) == bool(known[r.doc_id]) for r in held) > 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
    kept = rule_ensemble.keep_good_documents(documents, labels)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.score >= 0.3}


def test_classifier_without_labels(corpus):
    documents, labels, _ = corpus
    assert {r.score for r in rule_ensemble.score_documents(documents, labels.limit(0)).collect()} == {0.5}


def test_tree_paths_become_rules():
    printed = "Tree 0 (weight 1.0):\n  If (feature 0 <= 0.5)\n   Predict: 1.0\n  Else (feature 0 > 0.5)\n   If (feature 1 <= 2.0)\n    Predict: 0.0\n"
    high, low = rule_ensemble.Condition("a", True, 0.5), rule_ensemble.Condition("a", False, 0.5)
    assert rule_ensemble.tree_paths(printed, ["a", "b"]) == {
        (low,),
        (high,),
        (high, rule_ensemble.Condition("b", False, 2.0)),
    }


def made_up_page(number, paragraphs):
    """An invented page of a site that marks its article by a plain div."""
    text = "".join(f"<p>Story {number} &amp; part {k}, told\n at&nbsp;some <b>length</b>.</p>" for k in range(paragraphs))
    comment = '<div class="comments"><p>Nice story, thank you all for it!</p></div>' if number % 2 else ""
    return (
        "<html><head><title>T</title></head><body><div id='menu'><ul><li>Home<li>News</ul></div>"
        f"<div class='c1'><h2>Title {number}</h2>{text}{comment}</div><div class='sidebar'>More</div>"
        "<form><p>Your mail</p></form><script>if (a < b) { x = '</p>' }</script></body></html>"
    )


def test_main_text_of_plain_divs(spark):
    staging.prepare(spark)
    pages = [(i, f"https://site.example/{i}", made_up_page(i, 1 + i % 4)) for i in range(12)]
    pages += [(50, None, None), (51, "x", ""), (52, "https://other.example/", "<p>Only this")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    found = {r.page_id: r.text for r in page_wrappers.extract_main_text(frame).collect()}
    for i in range(12):
        parts = [f"Story {i} & part {k}, told at some length." for k in range(1 + i % 4)]
        assert found[i] == "\n".join([f"Title {i}", *parts])
    assert (found[50], found[51], found[52]) == ("", "", "Only this")


def test_wrapper_generalises_pages():
    first, second = (page_wrappers.page_items(f"<div><h1>{a}</h1>{b}</div>") for a, b in [("A", "<p>x<p>y<p>z"), ("B", "<p>w")])
    wrapper = page_wrappers.align(first, second)
    assert [item[0] for item in wrapper] == ["div", "h1", "text", "h1", "group (p | text)", "/div"]
    assert wrapper[2][2] is None and not any(item[1] for item in wrapper)


def test_wrappers_of_irregular_pages_stop_growing():
    """Made-up articles whose blocks come in any order, so that hardly two pages have the same sequence of tags."""
    blocks = ["<p>{}</p>", "<ul><li>{}</ul>", "<blockquote>{}</blockquote>", "<h2>{}</h2>", "<div class='figure'><p>{}</p></div>"]
    draw = random.Random(5)
    wrapper, sizes = None, []
    for page in range(120):
        body = "".join(draw.choice(blocks).format(f"text {page} {k}") for k in range(40))
        page = f"<body><nav>Menu</nav><article><h1>Title {page}</h1>{body}</article><div class='end'>Imprint</div></body>"
        items = page_wrappers.page_items(page)
        wrapper = page_wrappers.align(wrapper, items) if wrapper else items
        sizes.append(len(wrapper))
    assert max(sizes[20:]) <= 2 * max(sizes[:20])
    assert page_wrappers.main_element(wrapper) == ("body/article", "")


def test_condensed_gaps_keep_the_elements_of_texts():
    def item(shape, optional=1):
        return [shape, optional, None, 1]

    gap = ["div a", "text", "/div", "text", "div a", "section", "text", "/div", "text", "div a", "text"]
    condensed = page_wrappers.condense([item("body", 0), *map(item, gap), item("/div", 0), item("text", 0)])
    shapes = ["body", "text", "div a", "text", "section", "text", "/section", "/div", "text"]
    assert [i[0] for i in condensed] == shapes
    assert [i[3] for i in condensed if i[0] == "text"] == [2, 2, 1, 1]


def main_texts(*pages):
    """The texts of invented pages of one host, by the wrapper they share."""
    wrapper, *others = map(page_wrappers.page_items, pages)
    for items in others:
        wrapper = page_wrappers.align(wrapper, items)
    return [page_wrappers.main_text(page, *page_wrappers.main_element(wrapper)) for page in pages]


def test_articles_with_the_same_opening():
    opening = "This is the daily report of the harbour office on all ships that came in or left, " * 2
    page = "<body><div class='t'><h1>Day {0}</h1></div><div class='c'><p>{1} {0} ships.</p></div></body>"
    found = main_texts(*(page.format(day, opening) for day in range(3)))
    assert found == [f"Day {day}\n{opening}{day} ships." for day in range(3)]


def test_a_menu_without_a_name_is_fixed_text():
    page = "<body><div class='a'><ul><li>Home<li>News<li>About</ul></div><div class='b'><p>Story {0}<p>Part {0}</div></body>"
    assert main_texts(*(page.format(k) for k in range(3))) == [f"Story {k}\nPart {k}" for k in range(3)]


@pytest.mark.parametrize(
    "article",
    [
        "<article><h1>Title {0}</h1><div class='content'><p>{1}</p></div></article>",
        "<div class='lead'>Title {0}</div><div class='text'><p>{1}</p></div>",
        "<div class='c'><p>Title {0}</p><table><tr><td>{1}</td></tr></table></div>",
    ],
)
def test_article_in_several_elements(article):
    pages = [f"<body><nav>Menu</nav>{article.format(k, f'long story {k} ' * 20)}</body>" for k in range(3)]
    assert main_texts(*pages) == [f"Title {k}\n" + " ".join([f"long story {k}"] * 20) for k in range(3)]


def test_lead_on_some_pages_only():
    pages = ["<body><div class='lead'>Lead</div><div class='c'>Story 0</div></body>", "<body><div class='c'>Story 1</div></body>"]
    assert main_texts(*pages) == ["Lead\nStory 0", "Story 1"]


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'>{0}<div class='site-footer'>Imprint</div></body>",
        "<body><div class='content with-sidebar'>{0}</div><div class='sidebar'>More</div></body>",
        "<body><main class='comments-open'>{0}<div id='comments'><p>Nice {1}</div></main></body>",
        "<body><div class='search'>{0}<div class='ad'>Buy {1}</div></div></body>",
        "<body><form id='page'>{0}<nav>Menu</nav></form></body>",
    ],
)
def test_article_in_an_element_named_like_an_aside(page):
    stories = [f"<h1>Title {k}</h1><p>{f'long story {k} ' * 20}</p>" for k in range(3)]
    expected = [f"Title {k}\n" + " ".join([f"long story {k}"] * 20) for k in range(3)]
    assert main_texts(*(page.format(story, k) for k, story in enumerate(stories))) == expected


def test_named_adverts_that_alone_differ_are_left_out():
    page = "<body><div class='ad'>Buy {0}</div><div class='c'><p>The same story on every page.</p></div></body>"
    assert main_texts(*(page.format(k) for k in range(3))) == ["The same story on every page."] * 3


NAMES_WITHIN_ARTICLES = (
    "comments-area post-comments comment-respond related-posts ad-container ad-slot share-buttons cookie-bar "
    "newsletter-signup widget-area"
)


@pytest.mark.parametrize("name", NAMES_WITHIN_ARTICLES.split())
def test_asides_within_an_article_are_left_out(name):
    page = "<body><article><header><h1>Title {0}</h1></header><p>{1}</p><div class='" + name + "'><p>Other {0}</div></article></body>"
    stories = [f"long story {k} " * 20 for k in range(3)]
    found = main_texts(*(page.format(k, story) for k, story in enumerate(stories)))
    assert found == [f"Title {k}\n{story.strip()}" for k, story in enumerate(stories)]


def test_the_header_of_the_page_is_left_out():
    page = "<body><header><h1>Site {0}</h1></header><article><p>Story {0}</p></article></body>"
    assert main_texts(*(page.format(k) for k in range(3))) == [f"Story {k}" for k in range(3)]
