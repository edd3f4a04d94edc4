"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from peakcast.llm import (divergence, fill_middle, html_text, language_id, language_model, line_dedup, mixing, ngram_trie, packing,
                          quality, simhash, sketches, token_counts, toxicity)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, key long, part int, s string"
LONG = " ".join(f"w{i % 977}" for i in range(30_000))


def texts(seed=3, n=60):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abeiosté") for _ in range(r.randint(2, 7)))
    return ["\n".join(" ".join(word() for _ in range(r.randint(5, 30))) + "." for _ in range(r.randint(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, very long and repeated texts, null ids and sources, clashing column names."""
    rows = [(i, t, f"src{i % 4}", i, 0, "x") for i, t in enumerate(texts())]
    rows += [(100, None, None, 1, 1, None), (101, "", "src1", 1, 1, None), (102, LONG, "src2", 1, 1, None),
             (103, rows[0][1], "src3", 1, 1, None), (104, " \n\t ", None, 1, 1, None), rows[5], rows[5], (None, "no id here", "src0", 1, 1, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_duplicates_match_all_pairs(spark, docs, nothing):
    found = simhash.near_duplicates(docs, distance=12).collect()
    assert len(found) == docs.count()
    rows = [(r.doc_id, np.uint64(r.fp % (1 << 64))) for r in found]
    group = {i: i for i, _ in rows if i is not None}
    find = lambda i: i if group[i] == i else find(group[i])
    for i, a in rows:
        for j, b in rows:
            if i is not None and j is not None and np.bitwise_count(a ^ b) <= 12:
                x, y = sorted((find(i), find(j)))
                group[y] = x
    assert all(r.component_id == find(r.doc_id) for r in found if r.doc_id is not None)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(60))
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("edits", [1, 2])
def test_near_lines_match_all_pairs(spark, edits):
    r = random.Random(edits)
    base = ["".join(r.choice("abcé ") for _ in range(r.randint(10, 20))) + "x" for _ in range(25)]

    def edited(line):
        line = list(line)
        for _ in range(r.randint(0, 3)):
            at = r.randrange(len(line))
            line[at:at + r.randint(0, 1)] = r.choice(["", "z", "a"])
        return "".join(line)

    lines = sorted({edited(b) for b in base for _ in range(4)})
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    read = line_dedup.document_lines(table)
    name = {(x.h, x.g): x.line for x in read.collect()}
    pairs = line_dedup.near_pairs(line_dedup.line_classes(read, edits), edits, 10)
    found = line_dedup.near_lines(pairs, line_dedup.texts_of(read, read), edits).collect()
    got = {frozenset((name[x.h, x.g], name[x.to_h, x.to_g])) for x in found}
    assert len(got) == len(found)
    long = [line for line in lines if len(line) >= 10]
    assert got == {frozenset((a, b)) for i, a in enumerate(long) for b in long[:i] if distance(a, b) <= edits}


def test_repeated_lines_go_and_rows_stay(spark, docs, nothing):
    table = spark.createDataFrame([(1, "one same line here\nfirst", 7), (2, "one same line here\n\nsecond", 7),
                                   (3, "one sama line here", 7), (4, None, 7), (5, "", 7)], "doc_id long, text string, h int") \
        .withColumns({"_id": F.lit(1), "repeats": F.lit(2), "row": F.lit(3), "line": F.lit(4)})
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()}
    assert got == {1: "one same line here\nfirst", 2: "\nsecond", 3: "", 4: None, 5: ""}
    assert line_dedup.drop_repeated_lines(docs).count() == line_dedup.line_report(docs).count() == docs.count()
    assert line_dedup.line_report(nothing).count() == 0


def test_long_lines_with_one_other_word_repeat(spark):
    line = "the committee will meet again on {} to vote"
    table = spark.createDataFrame([(1, line.format("Monday")), (2, line.format("Wednesday")), (3, line.format("Monday").replace("the", "another")),
                                   (4, "another committee will meet again on Friday to decide"), (5, "meet me on Monday")], "doc_id long, text string")
    assert {r.doc_id: r.repeats for r in line_dedup.line_report(table).collect()} == {1: [], 2: [0], 3: [0], 4: [], 5: []}
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(table).where("text = ''").collect()} == {2, 3}


def test_line_links_and_repeats_match_all_pairs(spark):
    r = random.Random(11)
    base = [[r.choice("one two three four five sixteen seventy".split()) for _ in range(r.choice([4, 7, 9]))] for _ in range(12)]

    def edited(words):
        words = list(words)
        for _ in range(r.choice([0, 1, 1, 2])):
            words[r.randrange(len(words))] = r.choice(["x", "another", "twos", "", "one two", "fo ur"])
        return " ".join(words)

    docs = [[edited(r.choice(base)) for _ in range(r.randint(1, 4))] for _ in range(60)]
    table = spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")

    def near(a, b):
        x, y = a.split(" "), b.split(" ")
        long = min(len(a), len(b)) >= 30 and len(x) == len(y) >= 5
        return a != b and (long and sum(v != w for v, w in zip(x, y)) == 1 or min(len(a), len(b)) >= 10 and distance(a, b) <= 1)

    lines = [(i, j, line) for i, d in enumerate(docs) for j, line in enumerate(d)]
    first = {}
    for i, j, line in lines:
        first.setdefault(line, (i, j))
    for x in line_dedup.line_report(table).collect():
        own = [(j, line) for i, j, line in lines if i == x.doc_id]
        assert x.links == sum(near(line, other) for _, line in own for other in first)
        assert x.repeats == [j for j, line in own if first[line] < (x.doc_id, j) or any(near(line, o) and first[o] < first[line] for o in first)]


def test_families_of_lines_are_not_paired(spark):
    line = "the committee will meet again on {} to vote"
    table = spark.createDataFrame([(i, line.format(f"day{i:05}x")) for i in range(3000)], "doc_id long, text string")
    lines = line_dedup.document_lines(table)
    wanted = line_dedup.sharing_words(line_dedup.line_classes(lines, 1))
    got = line_dedup.word_families(wanted, line_dedup.texts_of(lines, lines)).collect()
    assert len(got) == 3000 and {x.links for x in got} == {2999} and sum(not x.late for x in got) == 1
    assert line_dedup.near_pairs(line_dedup.line_classes(lines, 1), 1, 10).count() == 0


def test_toxic_words_are_learned_and_located(spark, docs, nothing):
    r = random.Random(1)
    rows = [(i, t + (" You grukfoo thing." if i % 4 == 0 else ""), i % 4 == 0) for i, t in enumerate(texts(8, 400))]
    r.shuffle(rows)
    table = spark.createDataFrame([(i, t, int(y)) for i, t, y in rows], "doc_id long, text string, toxic int")
    weights = toxicity.train(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.score_documents(table, weights).collect()
    scored = {x.doc_id: x.score for x in found}
    assert all("grukfoo" in x.worst_sentence and x.sentence_score <= x.score + 1e-9 for x in found if x.score >= 0.5)
    assert all((scored[i] >= 0.5) == y for i, _, y in rows if i >= 300)
    located = toxicity.offending_sentences(table, weights).collect()
    assert located and all("grukfoo" in x.sentence for x in located)
    assert toxicity.drop_toxic(docs, weights).count() == docs.count()
    blank = toxicity.score_documents(docs.where("doc_id in (100, 101, 104)"), weights).collect()
    assert [(x.score, x.sentence_score or 0.0) for x in blank if x.doc_id != 104] == [(0.0, 0.0)] * 2 and len(blank) == 3
    assert toxicity.score_documents(nothing, toxicity.train(nothing, table.where("false"))).count() == 0


def test_noisy_or_matches_a_product():
    r = random.Random(5)
    for _ in range(100):
        n = r.randint(1, 12)
        weights, ends = np.array([r.uniform(-3, 3) for _ in range(n)]), np.array([r.random() < 0.4 for _ in range(n)])
        sums, clean = [0.0], 1.0
        for i in range(n):
            sums[-1] += weights[i]
            if ends[i] and i < n - 1:
                sums.append(0.0)
        for z in sums:
            clean *= 1 - 1 / (1 + np.exp(-(z - 2.0)))
        score, by_sentence = toxicity.noisy_or(weights, ends, -2.0)
        assert score == pytest.approx(1 - clean) and by_sentence == pytest.approx([1 / (1 + np.exp(2.0 - z)) for z in sums])


def test_mix_meets_targets(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    by = {}
    for r in rows:
        assert r.size <= 30_000 and 0 <= r.copies <= 2
        by.setdefault(r.source, []).append(r)
    assert sum(g[0].target for g in by.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for g in by.values():
        assert g[0].target <= 2 * sum(r.size for r in g) + 1e-6 and g[0].source_size == sum(r.size for r in g)
    assert mixing.mix_sources(nothing).count() == 0
    assert mixing.share_targets([100, 100, 1000], [3, 1, 2], 1800) == [200, 200, 1400]


def test_words_taken_come_near_the_targets(spark):
    r = random.Random(6)
    rows = [(i, " ".join(["w"] * r.randint(1, 60)), f"s{i * i % 7 % 4}") for i in range(2000)]
    taken, target = Counter(), {}
    for x in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[x.source] += x.copies * x.size
        target[x.source] = x.target
    assert len(target) > 2 and all(taken[s] == pytest.approx(t, rel=0.03) for s, t in target.items())


def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def test_packing_is_whole_and_tight(docs, nothing):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, ranks(), limit=256).toPandas()
    for doc_id, text in ((102, LONG), (101, ""), (3, docs.where("doc_id = 3").first().text)):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        own = got[got.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids)
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert g.offset.tolist() == [0, *g.length.cumsum().tolist()[:-1]] and g.length.sum() <= 256
    assert got.sequence_id.nunique() <= got.length.sum() / 256 * 1.1 + 2
    assert packing.pack_documents(nothing, ranks()).count() == 0


def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_token_totals_of_a_table(docs, nothing):
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    got = token_counts.count_tokens(docs, piece_model()).collect()
    want = [(d.doc_id, len((d.text or "").encode()), len(pieces.encode(d.text or ""))) for d in docs.collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert token_counts.count_tokens(nothing, piece_model()).count() == 0


def test_prefix_counts_equal_encoding_again():
    import sentencepiece
    model = piece_model()
    counts, pieces = token_counts.PrefixCounts(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    r = random.Random(2)
    for text in ["", " ", "a  b ", "</s>x", *("".join(r.choice("ab \n▁é") for _ in range(25)) for _ in range(200)), *texts(4, 5)]:
        cut = r.randint(0, len(text))
        assert counts.table(text)[1][-1] == len(pieces.encode(text))
        assert counts.prefix(text, cut) == len(pieces.encode(text[:cut]))
        assert len(pieces.encode(text[:counts.longest_prefix(text, 7)])) <= 7


def test_quality_counts_match_brute_force(spark, docs, nothing):
    docs = docs.select("doc_id", "text").unionAll(spark.createDataFrame([(200, "#a *b* $5 & <c> 7% | d\n#\n#"), (201, "é# " * 40)], "doc_id long, text string"))
    rows = {(r.doc_id, r.n_words): r for r in quality.apply_rules(docs).collect()}
    for d in docs.collect():
        w = words(d.text)
        lines = [x for x in (d.text or "").split("\n") if words(x)]
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        r = rows[d.doc_id, len(w)]
        symbols = sum(c in "#*$%&|<>" for c in d.text or "")
        assert (r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and not (r.kept and r.base_failed)
    assert quality.apply_rules(nothing).count() == 0


def test_sketches_pair_each_document_with_the_next(docs, nothing):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    text = {r.doc_id: r.text or "" for r in unique.collect()}
    ids = sorted(text)
    got = {r.doc_id: r for r in sketches.fingerprints(unique).collect()}
    for i, k in enumerate(ids):
        own, following = text[k], text[ids[(i + 1) % len(ids)]]
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[k].n_chars == len(own)
    assert got[0].fingerprint == got[103].fingerprint
    assert sketches.fingerprints(docs).count() == docs.count() and sketches.fingerprints(nothing).count() == 0


def test_language_model_counts_and_sums(docs, nothing):
    held = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    got = language_model.score_documents(docs, held).collect()
    all_docs = docs.collect()
    token = lambda t: (t or "").encode().lower().split() + [None]
    count = Counter(w for d in all_docs if d.doc_id is None or d.doc_id % 7 != 2 for w in token(d.text))
    total, distinct = sum(count.values()), len(count)
    want = sorted(round(float(sum(np.log10((count[w] + 1) / (total + distinct + 1)) for w in token(d.text))), 4) for d in all_docs)
    assert sorted(round(r.base_score, 4) for r in got) == pytest.approx(want, rel=1e-5)
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    assert language_model.score_documents(nothing, held).count() == 0


def test_language_model_knows_rare_words_in_context(spark):
    r = random.Random(5)
    filler = [(i, " ".join(f"w{r.randrange(3000)}" for _ in range(400))) for i in range(100)]
    rows = [*filler, (200, "rareone raretwo rarethree"), (201, "x rareone raretwo rarethree"), (300, "rareone raretwo rarethree"), (301, "rarethree raretwo rareone")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {x.doc_id: x for x in language_model.score_documents(table, F.col("doc_id") >= 300).collect()}
    assert got[300].base_score == pytest.approx(got[301].base_score) and got[300].score > got[301].score + 3

    train = [[None, None, *t.split(), "."] for i, t in rows if i < 300]
    grams = [Counter(tuple(t[i - n:i + 1]) for t in train for i in range(2, len(t))) for n in range(3)]
    mass = sum(grams[0].values()) + len(grams[0]) + 1
    after = [{}, *({c: [n for g, n in found] for c, found in by_context(g).items()} for g in grams[1:])]

    def chance(gram):
        if len(gram) == 1:
            return (grams[0][gram] + 1) / mass
        seen, below = after[len(gram) - 1].get(gram[:-1], []), chance(gram[1:])
        return (max(grams[len(gram) - 1][gram] - 0.5, 0) + 0.5 * len(seen) * below) / sum(seen) if seen else below

    for i, text in rows[-6:]:
        said = [None, None, *text.split(), "."]
        exact = sum(np.log10(chance(tuple(said[j - 2:j + 1]))) for j in range(2, len(said)))
        # Each of the quantised probabilities is rounded down by at most a tenth.
        assert exact - len(said) * 2 / ngram_trie.STEPS <= got[i].score <= exact + 1e-6


def by_context(grams):
    found = {}
    for gram, n in grams.items():
        found.setdefault(gram[:-1], []).append((gram, n))
    return found


def test_trie_answers_like_a_dictionary():
    r = np.random.default_rng(1)
    contexts, words = r.integers(0, 1 << ngram_trie.CONTEXT_BITS, 500), r.integers(0, 1 << ngram_trie.WORD_BITS, 3000)
    pick = np.minimum(r.geometric(0.05, 9000), 499)
    said = contexts[pick] << ngram_trie.WORD_BITS | words[r.integers(0, 6 * pick + 1)]
    grams, counts = np.unique(said.astype(np.uint64), return_counts=True)
    trie = ngram_trie.Trie(grams, counts, 0.5)
    assert (trie.contexts.values() == np.unique(grams >> np.uint64(ngram_trie.WORD_BITS))).all()
    seen, total, after = dict(zip(grams.tolist(), counts.tolist())), Counter(), Counter()
    for gram, n in seen.items():
        total[gram >> ngram_trie.WORD_BITS] += n
        after[gram >> ngram_trie.WORD_BITS] += 1
    asked = np.sort(np.concatenate([grams, grams ^ np.uint64(1), grams ^ np.uint64(1 << 40), np.array([0, (1 << 54) - 1], np.uint64)]))
    chances, rests = (ngram_trie.VALUES[codes] for codes in trie.look_up(asked))
    for gram, chance, rest in zip(asked.tolist(), chances, rests):
        context = gram >> ngram_trie.WORD_BITS
        want = (max(seen.get(gram, 0) - 0.5, 0) / total[context], 0.5 * after[context] / total[context]) if context in total else (0, 1)
        assert all(x / 1.101 <= y <= x * 1.000001 for x, y in zip(want, (chance, rest)))
    empty = ngram_trie.Trie(grams[:0], counts[:0], 0.5).look_up(asked)
    assert (ngram_trie.VALUES[empty[0]] == 0).all() and (ngram_trie.VALUES[empty[1]] == 1).all()


def test_main_text_without_and_with_marks(spark):
    around = '<nav><a href="#">Menu item</a></nav><div class="ad">Buy now</div>'
    body = "<h1>Ti&eacute; A</h1><p>one <b>t</b>wo<br>three</p><form>q w e</form><p>four five  six</p>"
    tail = '<div class="comments"><p>I disagree a lot</p></div><footer>Owner</footer>'
    pages = [f"<body>{around}<article>{body}</article>{tail}</body>", f"<body>{around}<div class='post'>{body}</div>{tail}</body>", None, "", "<p"]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(table, html_text.learn_weights(table)).collect()}
    assert got == {0: "Tié A one two three four five six", 1: "Tié A one two three four five six", 2: "", 3: "", 4: ""}
    assert html_text.extract(table.where("false"), html_text.learn_weights(table.where("false"))).count() == 0


def test_scripts_end_at_their_closing_tag():
    page = "<article><p>one two</p><script>for(i=0;i<n;i++){f(i)}</script><p>three</p><STYLE>a<b</Style ><p>four</p></article>"
    assert html_text.main_text(page, {}) == "one two three four"


@pytest.mark.parametrize("wrapper", ["<form action='/'>", "<div class='page has-sidebar'>", "<form><div class='page has-sidebar'>"])
@pytest.mark.parametrize("mark", ["article", "div"])
def test_wrapped_pages_keep_their_text(wrapper, mark):
    story = f"<{mark}><h1>Title</h1><p>one two three four</p><p>five six seven</p></{mark}>"
    aside = "<div class='comments'><p>I disagree a lot</p></div><form>q w e</form><footer>Owner</footer>"
    ends = "</div>" * wrapper.count("<div") + "</form>" * wrapper.count("<form")
    page = f"<body><nav><a href='#'>Menu item</a></nav>{wrapper}{story}{aside}{ends}</body>"
    assert html_text.main_text(page, {}) == "Title one two three four five six seven"


def test_long_comments_are_no_article():
    page = f"<body><div><h1>Title</h1><p>one two three</p></div><div class='comments'><p>{'I disagree ' * 9}</p></div></body>"
    assert html_text.main_text(page, {}) == "Title one two three"


@pytest.mark.parametrize("part", ["section id='related'", "div class='notice-board'", "div class='search-algorithms'", "div class='ad-hoc'"])
def test_parts_of_an_article_named_like_surroundings_stay(part):
    tag = part.split()[0]
    page = f"<article><h1>Title</h1><p>one two three</p><{part}><h2>More</h2><p>four <a href='#'>five</a> six</p></{tag}><p>seven</p></article>"
    assert html_text.main_text(page, {}) == "Title one two three More four five six seven"


@pytest.mark.parametrize("part", ["section id='related'><a href='/x'>Read this next</a", "div class='notice'>We moved</div", "div class='ad-slot-2'>Buy now</div",
                                  "div class='share'><a href='/y'>Post it</a", "div class='cookie-notice'>We use cookies</div"])
def test_surroundings_inside_an_article_go(part):
    tag = part.split()[0]
    page = f"<article><h1>Title</h1><p>one two three</p><{part}></{tag}><p>four five</p></article>"
    assert html_text.main_text(page, {}) == "Title one two three four five"


def test_names_beside_marked_articles_are_learned(spark):
    story = "<h1>Title</h1><p>one two three four five six</p><p>seven eight nine ten</p>"
    box = "<div class='zq7'><p>Our shop has moved to a new street this week</p></div>"
    pages = [f"{box}<article>{story}</article>"] * 5 + [f"<div>{story}</div>{box}"]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    weights = html_text.learn_weights(table)
    assert weights["name zq7"] < -html_text.TELLING
    assert {r.text for r in html_text.extract(table, weights).collect()} == {"Title one two three four five six seven eight nine ten"}


def test_best_run_matches_all_runs():
    r = random.Random(8)
    for _ in range(300):
        scores = [r.choice([-3.0, -1.0, -0.5, 0.0, 1.0, 2.0]) for _ in range(r.randint(0, 12))]
        start, end = html_text.best_run(scores)
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0.0)
        assert sum(scores[start:end]) == max(best, 0.0)


def test_marks_teach_weights_but_do_not_choose_the_text(spark):
    menu = "<title>Site name</title><nav><a href='/'>Menu item</a> <a href='/b'>Other item</a></nav>"
    story = "<h1>Title</h1><p>one two three four five six</p><p>seven eight nine ten</p>"
    teaser = "<article class='card'><h3><a href='/next'>Read this next story</a></h3></article>"
    pages = [f"{menu}<article>{story}</article>"] * 5 + [
        f"{menu}<div class='post'>{story}</div>", f"{menu}<div class='post'>{story}</div>{teaser}", f"{menu}{teaser}<div class='post'>{story}</div>{teaser}"]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.text for r in html_text.extract(table, html_text.learn_weights(table)).collect()}
    assert got == {"Title one two three four five six seven eight nine ten"}


def examples(doc_id, text):
    """A text's tokens and its example, found by splitting all of it."""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_gap_examples_match_whole_tokenization_and_restore(spark, docs, nothing):
    r = random.Random(9)
    odd = ["".join(r.choice(["a", "é", " ", "\n", "\x0b", "\xa0", "<", "P", ">", "<S>" if i % 9 == 0 else "b"]) for _ in range(r.randint(0, 40))) for i in range(300)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    made = fill_middle.fill_in_middle(table)
    got = made.withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    text = {r.doc_id: r.text or "" for r in table.collect()}
    assert len(got) == table.count() and {r.form for r in got} == {"plain", "psm", "spm"}
    for x in got:
        assert x.restored == text[x.doc_id]
        if x.doc_id is not None:
            assert (x.n, x.form, x.prefix_chars, x.middle_chars, x.output) == examples(x.doc_id, text[x.doc_id])
    assert fill_middle.fill_in_middle(nothing).count() == 0


def test_token_places_do_not_depend_on_chunks(monkeypatch):
    monkeypatch.setattr(fill_middle, "CHUNK", 4)
    r, known = random.Random(4), fill_middle.ChunkCounts()
    for _ in range(500):
        text = "".join(r.choice("ab é\n\x1c  ") for _ in range(r.randint(0, 80)))
        places = fill_middle.TokenPlaces(text.encode(), known)
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        assert b"".join(places.chunks).decode() == text and places.count == len(tokens)
        assert [places.end(n) for n in range(len(tokens) + 1)] == [len("".join(tokens[:n]).encode()) for n in range(len(tokens) + 1)]


def divergence_by_pairs(rows):
    """The same report by way of every term for every pair of sources."""
    term, low = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {c: c + 32 for c in range(65, 91)}
    uses, holding, out = {}, {}, []
    for lang, source, text in rows:
        found = [t.translate(low) for t in term.findall(text or "")]
        uses.setdefault((lang or "", source or ""), Counter()).update(found)
        holding.setdefault(lang or "", Counter()).update(set(found))
    ranked = lambda found: sorted(found, key=lambda x: (-x[1], x[0].encode()))
    for lang, docs in holding.items():
        kept = [t for t, n in docs.items() if n >= 30]
        sources = {s: c for (of, s), c in uses.items() if of == lang}

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = ranked((o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s)
            terms = ranked((t, p[s][t] - q[t]) for t in kept if sources[s][t] and p[s][t] > q[t])[:50]
            out += [(lang, s, part, *x, i) for part, found in (("pair", pairs), ("term", terms)) for i, x in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [400_000, 50])
def test_source_divergence_matches_all_pairs(spark, docs, nothing, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD", held)
    r = random.Random(6)
    word = lambda: r.choice("Alpha beta gamma delta épée eta theta iota Kappa lambda mu nu xi".split()) + r.choice(["", "", "s", "x"])
    rows = [(i, r.choice(["en", "en", "fr", None]), r.choice(["a", "a", "b", "c", "é", None]), None if i % 50 == 0 else " ".join(word() for _ in range(r.randint(0, 30))))
            for i in range(600)] + [(900, "xx", "lonely", "few words"), (901, "yy", "a", None), (902, "yy", "b", "9 9")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").withColumn("term", F.lit(1)).withColumn("n", F.lit(2)).repartition(5)
    got = sorted(map(tuple, divergence.source_divergence(table).collect()))
    assert got == divergence_by_pairs([r[1:] for r in rows])
    assert divergence.source_divergence(nothing.withColumn("lang", F.lit("en"))).count() == 0


def test_languages_of_unseen_texts(spark, docs, nothing):
    said = {"en": "the quick brown fox jumps over a lazy dog while they think about what should have been there",
            "de": "der schnelle braune Fuchs springt über den faulen Hund und dann läuft er nicht mehr durch die Straße",
            "fr": "le renard brun saute par dessus le chien paresseux et puis il ne court plus dans les rues où nous étions"}
    r = random.Random(3)
    rows = [(i, lang, " ".join(r.sample(t.split(), 12)), i % 3 == 0) for i, (lang, t) in enumerate([*said.items()] * 40)]
    rows = [(i, lang, text, i >= 90) for i, lang, text, _ in rows] + [(500, "en", None, False), (501, None, "zzz", False), (502, "en", "12 - 34", True)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, held boolean").withColumn("score", F.lit("x"))
    profiles = language_id.learn_profiles(table.where("not held"))
    got = {x.doc_id: x for x in language_id.identify(table, profiles).collect()}
    assert profiles.langs == ["de", "en", "fr"] and len(got) == len(rows)
    assert all(got[i].lang_pred == lang and 0 < got[i].score <= 1 for i, lang, _, held in rows if held and i < 500)
    assert [(got[i].lang_pred, got[i].score) for i in (500, 502)] == [("und", 0.0)] * 2
    assert language_id.identify(docs, profiles).count() == docs.count()
    none = language_id.learn_profiles(nothing.withColumn("lang", F.lit("en")))
    assert {x.lang_pred for x in language_id.identify(docs, none).collect()} == {"und"}


def test_gram_counts_do_not_depend_on_pieces(monkeypatch):
    text = "Où  est-il? L'été, 12 nuits…ẞ"
    whole = language_id.gram_counts(text)
    padded = [f" {w} " for w in re.findall(r"[^\W\d_]+", text.lower())]
    assert whole[1].sum() == sum(len(w) - 2 + len(w) - 1 + len(w) - 2 for w in padded)
    for size in (1, 2, 3, 7, len(text)):
        monkeypatch.setattr(language_id, "TOGETHER", size)
        assert all((a == b).all() for a, b in zip(language_id.gram_counts(text), whole))
