"""The training-data operators against brute force, on small rows made up here and on the odd tables."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from edumart.llm import chat, decontaminate, language_id, near_dedup, neighbours, packing, quality, suffix_dedup, templates, url_filter

DOCS = "doc_id long, text string, source string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(2, 7)))
    base = [" ".join(word() for _ in range(90)) for _ in range(12)]
    rows = dict(enumerate(base))
    for i, t in enumerate(base):
        words = t.split()
        for k in range(3):  # near copies with 0 to 6 changed words
            for at in rng.integers(0, 90, 3 * k):
                words[at] = "x" + word()
            rows[100 + 10 * i + k] = " ".join(words)
        rows[300 + i] = base[(i + 1) % 12][:150] + " " + t[40:260]
    rows |= {900: None, 901: "", 902: "  \n ", 903: "one Two", 904: "one two", 905: "ab" * 4000, 906: "Été " * 3000, 907: "a" * 99}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_brute_force(docs, texts, none):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicate_groups(none).count() == 0


def test_similarity_estimate_is_close():
    rng = np.random.default_rng(0)
    a = np.unique(rng.integers(0, 2**63, 3000, dtype=np.uint64))
    b = np.sort(np.concatenate([a[:2400], np.unique(rng.integers(0, 2**63, 600, dtype=np.uint64))]))
    x, y = (near_dedup.sketches(s, np.array([0, len(s)])) for s in (a, b))
    assert abs(near_dedup.estimated_similarity(x, y, np.array([3000.0]), np.array([3000.0]))[0] - 2 / 3) < 0.15


def test_repeated_strings_match_brute_force(docs, texts, none):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 99):
            if (window := data[p : p + 100]) in seen:
                gone[p : p + 100] = True
            seen.add(window)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[i] = len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), sha(kept)
    rows = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_rows_that_repeat_a_document_are_no_repeats_of_it(docs):
    once, twice = (Counter(map(tuple, suffix_dedup.remove_repeats(d).collect())) for d in (docs, docs.union(docs)))
    assert twice == Counter({row: 2 * n for row, n in once.items()})


def test_two_stage_sorting_gives_suffix_arrays():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 300):
        text = rng.integers(0, 3, n).astype(np.uint8)
        data = text.tobytes()
        assert suffix_dedup.sort_suffixes(text, n + 8).tolist() == sorted(range(n), key=lambda i: data[i:])


def test_contamination_matches_brute_force(spark, docs, texts, none):
    items = {1: " ".join(texts[0].split()[5:30]), 2: "one two", 3: None, 4: "??", 5: texts[3], 6: "Été"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, t in items.items():
        w = words(t)
        for s in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[s : s + 10])].add(str(i))
    expected = {}
    for i, t in texts.items():
        w, hit, ids = words(t), set(), set()
        for s in range(len(w)):
            for n in {len(x) for x in windows}:
                if s + n <= len(w) and (who := windows.get(tuple(w[s : s + n]))):
                    hit.update(range(s, s + n))
                    ids |= who
        expected[i] = len(w), len(hit), len(ids), sha(",".join(sorted(ids))), bool(hit)
    assert {r[0]: tuple(r[1:]) for r in decontaminate.contamination(docs, benchmark).collect()} == expected
    near = {(r.doc_id, r.item_id) for r in decontaminate.proximity_matches(docs, benchmark).collect()}
    assert {(0, 1), (3, 5)} <= near
    assert decontaminate.contamination(none, benchmark).count() == 0


def test_token_ids_and_packing(docs, texts, none):
    from tokenizers import Tokenizer

    plain, own = Tokenizer.from_file(TOKENIZER), packing.WordTokenizer(TOKENIZER)
    odd = ["it's DON'T 3.14 a_b Ünḯ ÀÉ ª²½ <|endoftext|>a <|x a\x1cb \xa0 日本 語 ΣΑΣ İ \x00a\x7f größe", "", "’tis ﬁ"]
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for t in odd:
        assert own.encode(t).tolist() == plain.encode(t, add_special_tokens=False).ids
    rows = packing.pack_documents(docs, TOKENIZER, tokens=1024).collect()
    lengths, places = Counter(), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.start == 1024 * r.piece and len(part) == r.length and packing.zlib.crc32(part.tobytes()) == r.ids_crc32
        lengths[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert lengths == {i: len(x) for i, x in ids.items()}
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(places) <= -(-sum(lengths.values()) // 1024) + 2
    assert packing.pack_documents(none, TOKENIZER).count() == 0


def test_local_search_empties_a_bin():
    lengths = [6, 5, 3, 3, 3, 3, 1]
    bins = packing.local_search([[0, 2], [1, 3], [4, 5], [6]], lengths, 12)
    assert sorted(i for b in bins for i in b) == list(range(7)) and all(sum(lengths[i] for i in b) <= 12 for b in bins)
    assert len(bins) == 2


def test_local_search_empties_what_the_first_placement_left():
    lengths = np.random.default_rng(5).integers(1, 900, 3000).tolist()
    first = packing.next_fit(lengths, 2048)
    bins = packing.local_search(first, lengths, 2048)
    assert sorted(i for b in bins for i in b) == list(range(3000)) and max(sum(lengths[i] for i in b) for b in bins) <= 2048
    assert len(bins) <= -(-sum(lengths) // 2048) + 1 < len(first) - 50
    halves = packing.next_fit([1025] * 40, 2048)
    assert len(packing.local_search(halves, [1025] * 40, 2048)) == 40 and packing.local_search([], [], 2048) == []


def test_rows_that_repeat_a_document_are_packed_each(docs):
    packed = packing.pack_documents(docs.union(docs), TOKENIZER, tokens=1024).collect()
    assert set(Counter((r.doc_id, r.piece) for r in packed).values()) == {2}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


def test_languages_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    unseen = language_id.identify(docs.where("doc_id % 2 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert unseen.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "the"), (4, "½ ² ① Ⅷ"), (5, "日")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language_id.identify(odd, model).collect()} == {1: True, 2: True, 3: False, 4: True, 5: False}
    untrained = language_id.train(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify(odd, untrained).collect()} == {"und"}


def test_quality_is_learned(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id % 3 > 0"))
    rows = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", quality.quality_of(F.col("text"), model).alias("s")).collect()
    good, bad = ([r.s for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("x" * 50_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_of(F.col("text"), model)).collect())


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 8)) + 4 * rng.normal(size=(12, 8))[rng.integers(0, 12, 1500)]
    x[1000:1100] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] + [1.0] * 7), (2004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q, got in found.items():
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        hits += len({i for i, _ in got} & set(best.tolist()))
        assert len(got) == 10 and all(abs(s - far[i]) < 1e-9 for i, s in got)
    assert len(found) == 30 and hits >= 0.9 * 300
    assert [i for i, _ in found[0]] == list(range(1000, 1010))
    few = table.where("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few).count() == 12
    assert neighbours.nearest_neighbours(table.where("false"), few).count() == 0


def test_a_part_with_most_vectors_is_searched_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1200, 4))
    x[:1000] *= 1e-3  # most lie together
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    whole = set(map(tuple, neighbours.nearest_neighbours(table, table.where("vec_id % 40 = 0")).collect()))
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    assert set(map(tuple, neighbours.nearest_neighbours(table, table.where("vec_id % 40 = 0")).collect())) == whole
    assert len(whole) == 300


def test_main_text_without_the_sites_template(spark):
    page = "<html><head><title>T{0}</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>{1}<aside>More</aside><footer>&copy; us</footer>"
    story = '<div class="post"><h1>Title {0}</h1><p>Text&nbsp;{0} &amp; <b>m</b>ore{0}<br>line{0}<script>"</p>"</script><p>Follow our site</div><div class="comments">first!</div>'
    rows = [(i, f"http://a.org/{i}", page.format(i, story.format(i))) for i in range(8)]
    rows += [(20, "http://b.org/", page.format(0, "<article><h1>A</h1>one  two</article>")), (21, None, None), (22, "http://a.org/x", "")]
    found = {r.page_id: r.text for r in templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} Text {i} & more{i} line{i}" for i in range(8)} | {20: "A one two", 21: "", 22: ""}


def test_one_short_vector_doesnt_leave_out_the_others(spark):
    rng = np.random.default_rng(4)
    first = spark.range(60).orderBy(F.xxhash64("id")).first().id
    rows = [(i, rng.normal(size=3 if i == first else 8).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in neighbours.nearest_neighbours(table, table).collect())
    assert found == {i: 10 for i in range(60) if i != first}


def main_texts(spark, pages):
    rows = [(i, f"http://a.org/{i}", html) for i, html in pages.items()]
    return {r.page_id: r.text for r in templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_site_texts_inside_articles_are_left_out(spark):
    page = "<html><body><article><h1>Title {0}</h1><p>Story {0}</p><div class=box><p>Follow our site</p></div></article></body></html>"
    pages = {i: page.format(i) for i in range(8)}
    copies = {i: page.format("of a copy") for i in range(20, 32)}
    assert main_texts(spark, pages | copies) == {i: f"Title {i} Story {i}" for i in pages} | {i: "Title of a copy Story of a copy" for i in copies}


def test_articles_keep_common_headings_and_oddly_named_parts(spark):
    page = "<article><h1>T{0}</h1><h2>Summary</h2><p>a{0}</p><h2>Method</h2><div class='search-tips'>b{0}</div><div id=related-work>c{0}</div><div class=related>x{0}</div></article>"
    assert main_texts(spark, {i: page.format(i) for i in range(8)}) == {i: f"T{i} Summary a{i} Method b{i} c{i}" for i in range(8)}


def test_few_texts_of_each_language_are_picked_by_hash(spark):
    rows = [(f"{c} {i}", lang) for lang, c in (("a", "xx"), ("b", "yy")) for i in range(300)]
    few, all_texts = (language_id.train(spark.createDataFrame(rows * 2, "text string, lang string"), n) for n in (1, 1000))
    assert few.languages == all_texts.languages == ["a", "b"]
    assert len(few.levels[3].grams) < len(all_texts.levels[3].grams)


def test_long_pages_and_large_layouts_dont_empty_others(spark):
    page = '<html><body><div id="post-{0}" class="text postid-{0}"><p>{1}</p></div></body></html>'
    pages = {i: page.format(i, f"short {i}") for i in range(8)} | {8: page.format(8, "long " * 900)}
    gallery = "<html><body><div class=gallery><p>picture {0}</p></div></body></html>"
    pages |= {i: gallery.format(i) for i in range(20, 26)} | {i: page.format(i, f"{i} " * 500) for i in range(30, 60)}
    found = main_texts(spark, pages)
    assert [found[i] for i in range(8)] == [f"short {i}" for i in range(8)] and len(found[8]) == 4499
    assert [found[i] for i in range(20, 26)] == [f"picture {i}" for i in range(20, 26)]


def test_url_verdicts_follow_links(spark):
    rows = [
        (1, "http://a.org/x#y", '<LINK href="https://sh.net/es/1" rel="canonical">'),
        (2, "http://b.org/", '<meta http-equiv="refresh" content="0; url=http://a.org/x">'),
        (3, "http://www.Example.com/en/k", "<link rel=canonical href=//sh.net/es/1>"),
        (4, None, None),
        (5, "http://c.org/p/q", '<link rel=canonical href="r">'),
        (6, "http://example.com/en/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()}
    assert found == {
        1: (None, "block"), 2: (None, "block"), 3: ("www.example.com/en/", "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: ("example.com/en/", "block"),
    }


def test_chats_can_be_read_back(spark):
    # Made-up turns with control strings, escapes, repeated roles, NULLs and ties.
    turns = [(1, 0, "user", "a\\b<|im_end|>\n"), (1, 1, "user", None), (1, 2, "assistant", "x\\a\\0<|im_sep|>"), (1, 3, "assistant", "é</s>"),
             (1, 3, "assistant", "é</s>"), (2, None, None, "[INST]"), (2, 0, "a\nb", "")]
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert rows[conv].n_turns == len(own) and rows[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in own))
        assert rows[conv].loss_chars == len(learned) and rows[conv].loss_sha256 == sha(learned)
