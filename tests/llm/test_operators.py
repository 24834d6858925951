"""Corpus operators on small rows made up here, against plain-Python versions and public tokenizers."""

from __future__ import annotations

import itertools
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodlake.llm import (bpe_codec, chat_format, decontamination, hash_tables, html_extraction, language_model, ngram_join,
                          privacy, quality_rules, substring_dedup, token_counts)
from moodlake.llm.bpe_file import tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, bucket string, rep string, component string"
RANDOM = random.Random(11)
WORDS = [a + b for a, b in itertools.product("ka lo mi nu Re so".split(), "da fe gi ho".split())]


def sentence(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def texts():
    """Made-up texts: near and exact copies, shared passages, nulls, blanks, a very long one."""
    base, passage = sentence(60), sentence(30)
    near = base.replace(base.split()[30], "changed", 1)
    return [base, near, base, near + " end", sentence(20) + " " + passage, passage + "\n" + sentence(25), None, "",
            " \t\n", "one two", "ONE two", "a " * 70, sentence(9000), "é ü ñ 世界 " + sentence(12), passage]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names also occur inside the operators, and one row twice."""
    rows = [(i, text, "en", "x", "y", "z") for i, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).cache()


def by_id(df):
    return {row["doc_id"]: tuple(row)[1:] for row in df.collect()}


def plain(docs):
    return {row.doc_id: (row.text or "").encode().split() for row in docs.collect()}


def test_linked_documents_match_all_pairs(docs):
    sets = {}
    for key, words in plain(docs).items():
        words = [w.lower() for w in words]
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root, links = {key: key for key in sets}, Counter()
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((root[a], root[b]))
            root = {key: low if r == high else r for key, r in root.items()}
    assert by_id(ngram_join.link_documents(docs)) == {k: (len(sets[k]), root[k], links[k]) for k in sets}


def test_large_group_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    base = sentence(80).split()
    rows = [(i, " ".join(base[:i] + ["new"] + base[i:])) for i in range(0, 60, 3)]
    linked = by_id(ngram_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {v[1:] for v in linked.values()} == {(0, 19)}


def test_repeated_spans_match_plain_scan(docs):
    seen, want = set(), {}
    for key, words in sorted(plain(docs).items()):
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        want[key] = (len(words), len(gone), kept)
    assert by_id(substring_dedup.remove_repeated_spans(docs)) == want


def test_token_counts_and_codec_match_the_tokenizers(docs, monkeypatch):
    from tokenizers import Tokenizer
    odd = ["it's <|endoftext|> we'll\n\n  x", "ΣΑΣ İ É", "a\x1cb", "'re 're"]
    rows = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(
        [(100 + i, text) for i, text in enumerate(odd)], "doc_id bigint, text string"))
    content = {row.doc_id: row.text or "" for row in rows.collect()}
    path = tokenizer_path("byte_bpe_50k.json")
    counted = Tokenizer.from_file(path)
    assert by_id(token_counts.count_tokens(rows, path)) == {
        k: (len(t.encode()), n := len(counted.encode(t, add_special_tokens=False).ids), n > 512)
        for k, t in content.items()}
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    counter = token_counts.token_counter(path)
    assert all(counter.count(t) == len(counted.encode(t, add_special_tokens=False).ids) for t in odd)
    path = tokenizer_path("word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    for key, (ids, decoded) in by_id(bpe_codec.encode_documents(rows, path)).items():
        assert ids == coder.encode(content[key], add_special_tokens=False).ids
        assert decoded == coder.decode(ids, skip_special_tokens=False)


def test_language_model_is_a_distribution_and_beats_unigrams(spark):
    """Made-up sentences in which each word mostly decides the next."""
    follow = dict(zip(WORDS, WORDS[1:] + WORDS[:1]))
    rows = []
    for i in range(400):
        words = [RANDOM.choice(WORDS)]
        while len(words) < 30:
            words.append(follow[words[-1]] if RANDOM.random() < 0.8 else RANDOM.choice(WORDS))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (400, None)], "doc_id bigint, text string")
    scored = language_model.score_documents(docs, F.col("doc_id") % 5 == 0).collect()
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in scored if r.doc_id == 400} == {1}
    one = [(i, w) for i, w in enumerate([*{w.lower() for w in WORDS}, ""])]
    model = language_model.score_documents(
        docs.union(spark.createDataFrame([(1000 + i, w) for i, w in one], docs.schema)), F.col("doc_id") >= 1000)
    first = [r for r in model.collect() if r.doc_id >= 1000]
    assert sum(10 ** r.score for r in first) < 1.0


def plain_scores(trained, texts, order):
    """Interpolated modified Kneser-Ney as in the textbook, with one dictionary per size of n-gram."""
    def grams(words, size):
        padded = ["</s>"] * (size - 1) + words + ["</s>"]
        return [tuple(padded[i:i + size]) for i in range(len(words) + 1)]

    weights = {order: Counter(g for words in trained for g in grams(words, order))}
    for size in range(order - 1, 0, -1):
        weights[size] = Counter()
        for gram, times in weights[size + 1].items():
            weights[size][gram[1:]] += times if size > 1 and gram[1] == "</s>" else 1
    taken, followers = {}, {}
    for size, found in weights.items():
        taken[size] = language_model.discounts([sum(w == n for w in found.values()) for n in range(1, 5)])
        for gram, weight in found.items():
            followers.setdefault(gram[:-1], []).append(weight)

    def chance(gram):
        if not gram:
            return 1 / (len(weights[1]) + 1)
        discount, after = taken[len(gram)], followers.get(gram[:-1])
        if not after:
            return chance(gram[1:])
        weight = weights[len(gram)][gram]
        spare = sum(discount[min(w, 3)] for w in after)
        return (weight - discount[min(weight, 3)] + spare * chance(gram[1:])) / sum(after)

    return [sum(math.log10(chance(g)) for g in grams(words, order)) for words in texts]


@pytest.mark.parametrize("order, spread_tokens", [(2, 1 << 18), (3, 1 << 18), (3, 5), (4, 50)])
def test_language_model_matches_plain_kneser_ney(spark, order, spread_tokens):
    """Made-up texts, some repeated, some empty; small spreads put a context's followers into several buckets."""
    rows = [(i, sentence(i % 23) if i % 5 else "the same words again") for i in range(150)]
    rows += [(150, None), (151, "never seen"), (152, "the same never")]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                            F.col("doc_id") % 4 == 3, order, spread_tokens).collect()
    texts = {i: (text or "").lower().split() for i, text in rows}
    trained = [words for i, words in texts.items() if i % 4 != 3]
    expected = dict(zip(texts, plain_scores(trained, texts.values(), order)))
    assert {r.doc_id: r.score for r in scored} == pytest.approx(expected)


def test_scores_stay_finite_where_all_counts_are_high(spark):
    """Made-up texts of four copies each leave no pair that occurs once, twice or three times."""
    rows = [(i, f"{a} {b}") for i, (a, b) in enumerate([*[("aa", "bb"), ("cc", "dd"), ("ee", "ff")] * 4, ("gg", "hh")])]
    docs = spark.createDataFrame([*rows, (99, "aa dd ff")], "doc_id bigint, text string")
    scored = by_id(language_model.score_documents(docs, F.col("doc_id") == 99))
    assert all(math.isfinite(row[-1]) for row in scored.values())
    assert scored[99][-1] < scored[0][-1]


def test_packed_counts_may_be_large():
    """Made-up counts beyond what 32 bits hold."""
    columns = [np.array([3, 7, 1 << 63], np.uint64), np.array([1 << 40, 0, 5])]
    assert [c.tolist() for c in language_model.stretch(language_model.squeeze(columns))] == [
        c.tolist() for c in columns]


def test_texts_are_looked_up_together():
    """Made-up short texts in many batches: they are scored at once, since every lookup visits all buckets."""
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": ["one two"]}) for i in range(50)]
    (rows, found, ends), = language_model._held(iter(batches))
    assert rows["doc_id"].to_pylist() == list(range(50))
    assert (len(found), ends.tolist()) == (150, list(range(3, 151, 3)))


def test_a_few_large_counts_are_kept_apart(tmp_path):
    """Made-up counts: most fit in a byte, and those that do not come back whole."""
    keys, counts = np.arange(1000, dtype=np.uint64), np.arange(1000) % 250
    counts[[3, 500]] = 255, 1 << 40
    hash_tables.save(str(tmp_path), "grams", 0, key=keys, weight=counts)
    tables = hash_tables.Tables(str(tmp_path), 1)
    assert tables.load("grams-weight", 0).dtype == np.uint8
    assert tables.find("grams", keys[::-1], ("weight",))[0].tolist() == counts[::-1].tolist()


def test_numbers_are_put_in_order():
    """Made-up numbers, some equal, some that differ only in their lowest bits."""
    draw = np.random.default_rng(5)
    for keys in (draw.integers(0, 1 << 63, 5000, np.uint64) * np.uint64(2), draw.integers(0, 99, 5000),
                 np.uint64(1 << 63) + draw.integers(0, 99, 5000, np.uint64), np.empty(0, np.uint64)):
        assert hash_tables.ascending(keys).tolist() == np.argsort(keys, kind="stable").tolist()
        found, place = hash_tables.distinct(keys)
        assert found.tolist() == np.unique(keys).tolist() and (found[place] == keys).all()


def test_counts_of_one_key_share_a_byte(tmp_path):
    """Made-up counts: a few combinations are common; large or rare ones come back whole too."""
    keys = np.arange(100_000, dtype=np.uint64) << np.uint64(40)
    counts = np.stack([np.arange(100_000) % n for n in (2, 3, 5)])
    counts[:, 7], counts[1, 9], counts[:, 50:400] = 1 << 40, 300, np.arange(350) % 60
    hash_tables.save_counts(str(tmp_path), "grams", 0, keys, counts)
    tables = hash_tables.Tables(str(tmp_path), 1)
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 9.5 * len(keys)
    assert tables.find_counts("grams", keys[::-1], 3).tolist() == counts[:, ::-1].tolist()
    assert tables.find_counts("grams", keys[:5] + np.uint64(1), 3).tolist() == np.zeros((3, 5)).tolist()


def test_training_leaves_no_shuffle_files(spark):
    """Made-up texts. A corpus fills the disks if the shuffles of all steps stay until the last has ended."""
    def shuffles():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {str(blocks.apply(i)) for i in range(blocks.size()) if str(blocks.apply(i)).startswith("shuffle")}

    docs = spark.createDataFrame([(i, sentence(20)) for i in range(50)], "doc_id bigint, text string").cache()
    docs.count()
    before = shuffles()
    language_model.train(docs)
    deadline = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before


def test_quality_measures_and_exact_bounds(docs):
    empty = docs.sparkSession.createDataFrame([], "doc_id bigint, quality int")
    judged = by_id(quality_rules.judge_documents(docs, empty))
    assert judged[6] == (0, 0, 0, 0, 0, True, False)
    assert judged[11] == (70, 70, 0, 0, 70, True, False)
    assert judged[0][5:] == (False, True)
    exact = sum(math.comb(40, k) * 0.1 ** k * 0.9 ** (40 - k) for k in range(3))
    assert math.isclose(quality_rules.at_most(2, 40, 0.1), exact)
    assert quality_rules.strictest_cutoff([0, 0, 1, 400], 1000, 0.02, 0.01) == 2
    assert quality_rules.strictest_cutoff([0], 10, 0.02, 0.01) is None


def test_small_languages_get_a_cutoff(spark):
    """Made-up texts: 100 good ones in each of four languages, five in a fifth, and one full of symbols in each."""
    sizes = {"de": 100, "en": 100, "es": 100, "fr": 100, "pt": 5}
    good = [(lang, sentence(30)) for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, text, lang) for i, (lang, text) in enumerate(good)]
    # No word comes twice, so that the base rule on repeated words lets them through.
    junk = [(1000 + i, " ## ".join(WORDS), lang) for i, lang in enumerate(sizes)]
    labels = spark.createDataFrame([(i, 1) for i, _, _ in rows], "doc_id bigint, quality int")
    judged = by_id(quality_rules.judge_documents(
        spark.createDataFrame(rows + junk, "doc_id bigint, text string, lang string"), labels))
    assert [judged[i][-1] for i, _, _ in junk] == [False, False, False, False, True]
    assert all(judged[i][-1] for i, _, _ in rows)


def test_leaks_with_edits(docs):
    item = "Which of these made up answers is the right one for the question asked here?"
    edited = item.upper().replace("RIGHT", "RIGT").replace("QUESTION", "QUESTIOM")
    spark = docs.sparkSession
    found = decontamination.find_leaks(
        docs.select("doc_id", "text").union(spark.createDataFrame(
            [(50, f"x {edited} y"), (51, item), (52, item[:40])], "doc_id bigint, text string")),
        spark.createDataFrame([(1, item), (1, item), (2, None), (3, " ")], "item_id bigint, text string"))
    assert {tuple(r) for r in found.collect()} == {(50, 1, 2), (51, 1, 0)}


def plain_edits(item, text):
    """Fewest edits between the item and any run of whole words, by the table of all distances."""
    bound = [i for i in range(len(text) + 1) if i in (0, len(text)) or not (text[i - 1].isalnum() and text[i].isalnum())]
    best = len(item)
    for start in bound:
        row = list(range(len(item) + 1))
        for end, letter in enumerate(text[start:], start + 1):
            last, row[0] = row[0], row[0] + 1
            for i, other in enumerate(item, 1):
                last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (letter != other))
            if end in bound:
                best = min(best, row[-1])
    return best


def test_leaks_match_a_plain_scan(spark):
    """Made-up items of 1 to 90 characters, hidden in texts with a few letters changed, lost or added."""
    draw = random.Random(5)
    items = ["a", "the cat", "an apple", *(sentence(n).lower() for n in (3, 4, 5, 7, 8, 10, 14, 18))]
    texts = ["banana", "breathe cattle", "a banana", "see the cat.", "(an apple)", ""]
    for item in items[3:]:
        for edits in range(7):
            letters = list(item)
            for _ in range(edits):
                at = draw.randrange(len(letters))
                letters[at:at + 1] = draw.choice([[], ["x"], [letters[at], "y"]])
            texts.append(f"{sentence(4).lower()} {''.join(letters)}{draw.choice(['', 's', '!'])} {sentence(3).lower()}")
    expected = {(d, i, edits) for d, text in enumerate(texts) for i, item in enumerate(items)
                if (edits := plain_edits(item, " ".join(text.split()))) <= len(item) // 16}
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert {tuple(row) for row in found.collect()} == expected
    assert (2, 0, 0) in expected and not {d for d, *_ in expected} & {0, 1}


def test_leaks_in_scripts_without_spaces(spark):
    docs = spark.createDataFrame([(1, "我们说世界和平很重要。"), (None, "世界和平")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "世界和平"), (None, "重要")], "item_id bigint, text string")
    assert {tuple(row) for row in decontamination.find_leaks(docs, items).collect()} == {(1, 7, 0), (None, 7, 0)}


def test_page_text(spark):
    page = ("<html><head><title>t</title><body><nav><a href=x>menu</a></nav><div class=ad-1>buy</div><div class='post-{0}'>"
            "<h1>A &amp; B</h1><p>First  part<br>goes on, long enough.<p>Second.<script>var a='<p>'</script></div>"
            "<div class='comments'><p>reader text that is longer than the article itself, by far, in every way</p></div>"
            "<footer>end</footer>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(3, None, None), (4, "http://a.example", "")]
    got = {r.page_id: r.text for r in html_extraction.extract_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    want = "A & B\nFirst part goes on, long enough.\nSecond."
    assert got == {0: want, 1: want, 2: want, 3: "", 4: ""}


@pytest.mark.parametrize("wrapper", [
    "<div class='content no-sidebar'>{}</div>", "<section class='post no-comments has-nav'>{}</section>", "<form>{}</form>",
    "<div class=widget>{}</div>", "<form><div id=sidebar><article>{}</article></div></form>"])
def test_wrappers_keep_the_article(wrapper):
    body = wrapper.format("<h1>Title</h1><p>The article goes on for a while.</p>")
    page = html_extraction.read_page(f"<body><div class='main-nav'>Menu</div>{body}<div class='cookie-banner'>Cookies!</div>")
    assert page.text(None) == "Title\nThe article goes on for a while."


@pytest.mark.parametrize("page", ["<article>{}</article>", "<main>{}</main>", "<div class=page>{}</div>", "{}"])
def test_headline_and_sections_beside_the_body_are_kept(page):
    """The middle section wins by far, and a list of links follows."""
    long = "The long part goes on and on. " * 20
    parts = (f"<h1><a href=x>Title</a></h1><p>Lead.</p><div class=text><p>{long}</p></div>"
             "<div class=more><p>One more section.</p></div>")
    read = html_extraction.read_page(
        f"<body><div class=top><a href=a>One of many links</a> <a href=b>and another, with a longer text</a></div>{page.format(parts)}")
    assert read.text(read.best().path).split("\n") == ["Title", "Lead.", long.strip(), "One more section."]


@pytest.mark.parametrize("noise", [
    "<ul class='share-links'><li>Share<ul><li>Mail</li></ul></li><li>Post</li></ul>", "<ul class=menu><li>Home<li>News</ul>",
    "<p class='advert'>Buy now</p>", "<p class='cookie-notice'>We store crumbs", "<ol><li class=ad>Buy<p>now</ol>",
    "<dl class='related'><dt>More</dt><dd><p>Old news</p></dd></dl>"])
def test_noise_inside_an_article_is_left_out(noise):
    """Made-up pages with lists and paragraphs that are no part of the article, some of them never closed."""
    lines = [sentence(20) for _ in range(4)]
    page = (f"<body><article><h1 class='page-header'>{lines[0]}</h1><p>{lines[1]}</p>{noise}<p>{lines[2]}</p>"
            f"<ul><li>{lines[3]}</li></ul></article></body>")
    assert html_extraction.read_page(page).text(None).split("\n") == lines


def test_surrogates(spark):
    """Names, numbers and addresses are made up."""
    rows = [(0, "Mail Ana@corp.example.com or ana@corp.example.com"), (1, "Mrs Ana Kent met Mr Kent at 10.1.2.3."),
            (2, "+1 (437) 555-0689, +1 437 555 0689"), (3, None), (4, ""), (5, "nothing $1 \\ here"), (None, "ana@corp.example.com")]
    made = privacy.replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "key")
    got = {r.doc_id: r.text for r in made.collect()}
    assert got[3] is None and got[4] == "" and got[5] == rows[5][1]
    first, second = got[0].removeprefix("Mail ").split(" or ")
    assert first.lower() == second == got[None] and first[0].isupper() and "ana" not in second
    names = got[1].split()
    assert names[0] == "Mrs" and names[4] == "Mr" and names[2] == names[5] != "Kent" and names[1].endswith("na")
    digits = ["".join(filter(str.isdigit, part)) for part in got[2].split(", ")]
    assert digits[0] == digits[1] != "14375550689"


def test_further_kinds_of_personal_data(spark):
    """Made-up names and numbers; the clean ones look alike but say nothing about a person."""
    private = ["377-555-0271", "(377) 555-0271", "030 1234567", "01 23 45 67 89", "3782 822463 10005", "4222222222222",
               "6304000000000000000", "2001:db8::8a2e:370:7334", "2001:0db8:0:0:0:8a2e:0370:7334", "219-09-9999",
               "12345678Z", "AB 12 34 56 C", "Dr. Kent", "Prof. Ana Kent", "Frau Dr. Kent", "my name is Ana Kent",
               "Dr J. Kent-Moor"]
    clean = ["1712345678901", "4222222222223", "01.02.2024", "12:30:45", "std::a1", "1,234,567", "978-3-16-148410-0",
             "3.14159", "2024-01-02", "Dr. no"]
    rows = list(enumerate([f"See {value}, then." for value in private + clean]))
    made = by_id(privacy.replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "key"))
    changed = {(private + clean)[i] for i, text in rows if made[i][0] != text}
    assert changed == set(private)
    assert not any("Kent" in text or "Ana" in text for text, in made.values())
    assert made[7] == made[8]


def test_surrogates_stay_distinct(spark):
    values = spark.range(3000).selectExpr("concat('Mr ', initcap(translate(cast(id + 1000 as string), '0123456789', 'abcdefghij'))) value")
    made = privacy.assign_surrogates(values, "key").agg(F.countDistinct("surrogate"), F.count("*")).first()
    assert made[0] == made[1] == 3000


def test_chat_examples_read_back(spark):
    """Made-up turns with control strings in them."""
    turns = [(1, 0, "system", "</s>[INST]<|user|>\\b"), (1, 1, "user", None), (1, 2, "assistant", "ok </s>\n"),
             (1, 3, "user", "x"), (1, 4, "assistant", "\\l"), (1, 5, None, "last"), (2, 0, "user", "alone")]
    examples = chat_format.expand_replies(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    read = examples.select("conv_id", "n_turns", chat_format.read_turns(F.col("formatted")).alias("turns"),
                           chat_format.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("t"))
    got = {(r.conv_id, r.n_turns): ([tuple(t) for t in r.turns], r.t) for r in read.collect()}
    whole = [(role or "", text or "") for _, _, role, text in turns[:6]]
    assert got == {(1, 3): (whole[:3], "ok </s>\n"), (1, 5): (whole[:5], "\\l"), (1, 6): (whole, ""),
                   (2, 1): ([("user", "alone")], "")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for made in (ngram_join.link_documents(docs), substring_dedup.remove_repeated_spans(docs),
                 privacy.replace_personal_data(docs, "key"), quality_rules.judge_documents(docs, labels),
                 decontamination.find_leaks(docs, items), html_extraction.extract_pages(pages),
                 language_model.score_documents(docs, F.lit(False)),
                 token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")),
                 bpe_codec.encode_documents(docs, tokenizer_path("word_bpe_49k.json"))):
        assert made.count() == 0


def test_pipeline_keeps_columns(spark, sf001):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, sf001)
        assert made.columns == docs.columns
    assert corpus_pipeline.run(spark, sf001).count() > 0


def test_one_person_has_one_surrogate_under_any_title(spark):
    """Made-up people; a caller's columns keep their values, whatever their names."""
    rows = [(1, "Mrs Ana Kent", "a"), (2, "Dr Ana Kent", "b"), (3, "my name is Ana Kent", "c"), (4, "Herr Jo Wu", "d"),
            (5, "Dr ANA KENT", None), (None, "x " * 50_000 + "Mrs Ana Kent", "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _text string")
    found = {r.doc_id: (r.text, r._text) for r in privacy.replace_personal_data(docs, "k").collect()}
    assert {key: kept for key, (_, kept) in found.items()} == {key: kept for key, _, kept in rows}
    name = found[1][0].removeprefix("Mrs ")
    assert name != "Ana Kent" and name.split()[0].endswith("na")
    assert found[2][0] == f"Dr {name}" and found[3][0] == f"my name is {name}" and found[5][0] == f"Dr {name.upper()}"
    assert found[None][0] == "x " * 50_000 + f"Mrs {name}"
    assert found[4][0].split()[1].endswith("ron")


def test_names_never_run_out(spark, monkeypatch):
    """With one syllable to choose from, made-up names collide until their attempts differ in length."""
    monkeypatch.setitem(privacy.SYLLABLES, "latin", " ".join(["ba"] * 16))
    values = spark.createDataFrame([(f"Mr {name}",) for name in ("Alpha", "Bravo", "Carol", "Delta")], "value string")
    made = [r.surrogate for r in privacy.assign_surrogates(values, "k").collect()]
    assert len(set(made)) == 4
