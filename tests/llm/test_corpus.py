"""Corpus operators against brute force, round trips and odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import chat, decontaminate, jobs, mixing, page_text, similar_documents, token_files, url_rules, vector_search, warc, word_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _folder() -> str:
    return tempfile.mkdtemp(prefix="corpus-", dir="/tmp") + "/out"


def _words(n: int, seed: int) -> list[str]:
    some = random.Random(seed)
    return ["".join(some.choice(["ba", "lo", "ti", "ré", "un", "do"]) for _ in range(some.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near and exact copies, a very long text, repeated rows, nulls, empty and wordless texts."""
    long = " ".join(_words(30_000, 1))
    rows = [(k, " ".join(_words(60 + k, k)) + ".\nEnd", "en", f"s{k % 4}", 1, "x") for k in range(40)]
    near = rows[5][1].split(" ")
    near[30] = "changed"
    rows += [(50, " ".join(near), "en", "s1", 1, "x"), (51, rows[5][1], "en", None, 1, "x"), (51, rows[5][1], "en", None, 1, "x")]
    rows += [(60, long, None, "s0", 1, None), (61, None, "en", "s0", None, None), (62, "", "en", "s2", 0, None), (63, "?!  \n", "en", "s2", 5, None)]
    rows += [(None, "no id at all", "en", "s2", 12, None), (64, "a  b   c\n\n d  e 12's don't", "xx", "s3", 1, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_files_equal_whole_text_encoding(spark, docs, empty):
    from tokenizers import Tokenizer

    path = _folder()
    token_files.write_token_files(docs, path, jobs.tokenizer_file())
    got = token_files.with_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    want = {}
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        want[r.doc_id] = (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert {r.doc_id: (r.n_tokens, r.ids_crc32) for r in got} == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))
    path = _folder()
    token_files.write_token_files(empty, path, jobs.tokenizer_file())
    assert token_files.read_token_files(spark, path).count() == 0


def test_pieces_equal_whole_text_encoding():
    from tokenizers import Tokenizer

    tokenizer, encoder, some = Tokenizer.from_file(jobs.tokenizer_file()), token_files.PieceEncoder(jobs.tokenizer_file()), random.Random(3)
    parts = [*"aZé×ªßɏɐжا漢е\u0301'’.,<|>_-#09\t\n\r\0\u00a0\u2003😀", " ", " ", "  ", "'s", "'ll", " the", "Größe", "<|endoftext|>", "\n\n"]
    texts = ["".join(some.choices(parts, k=some.randint(0, 30))) for _ in range(5000)]
    ids, length = encoder.encode(pa.array(texts))
    want = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(length)[:-1])] == want


def test_pieces_in_use_stay_known(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 60)
    encoder, learned = token_files.PieceEncoder(jobs.tokenizer_file()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.append(len(pieces)), learn(pieces)))
    common = "".join(f" {a}{b}" for a in "bdfg" for b in "aeiou")
    for k in range(10):
        rare = "".join(f" {chr(97 + k)}{chr(97 + n)}zq" for n in range(20))
        ids, length = encoder.encode(pa.array([common + rare]))
        assert ids.tolist() == encoder._tokenizer.encode(common + rare, add_special_tokens=False).ids
    assert sum(learned) == 20 + 10 * 20


def test_passages_equal_brute_force(spark, docs, empty):
    text = {r.doc_id: r.text for r in docs.collect()}
    piece = lambda k, a, b: " ".join(text[k].split(" ")[a:b]).upper().replace("É", "é")
    items = [(1, piece(3, 10, 25)), (2, piece(3, 18, 30)), (2, piece(60, 20_000, 20_012)), (3, "no id"), (4, None), (5, ""), (6, piece(7, 0, 9) + " zzz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    lower = lambda t: WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    got = decontaminate.find_passages(docs, benchmark).collect()
    for r in got:
        words, hit, found = lower(r.text), set(), set()
        for item, t in items:
            w = lower(t)
            for phrase in [w[k : k + 10] for k in range(max(1, len(w) - 9))] if w else []:
                for k in range(len(words) - len(phrase) + 1):
                    if words[k : k + len(phrase)] == phrase:
                        hit.update(range(k, k + len(phrase)))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
        assert lower(r.clean_text) == [w for k, w in enumerate(words) if k not in hit]
    assert sum(r.n_hit for r in got) > 30
    assert decontaminate.find_passages(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert decontaminate.find_passages(empty, benchmark).count() == 0


def test_document_classes(docs, empty):
    got = {r.doc_id: r for r in similar_documents.similar_documents(docs).collect()}
    assert {k for k, r in got.items() if r.class_id == 5} == {5, 50, 51}
    assert (got[5].n_links, got[5].n_copies, got[50].n_links, got[50].n_copies) == (1, 2, 1, 0)
    assert all(r.class_id == k and r.n_links == 0 for k, r in got.items() if k not in (5, 50, 51))
    assert similar_documents.similar_documents(empty).count() == 0


def test_similarity_join_finds_links_in_large_groups(spark):
    base, some = _words(200, 9), random.Random(4)
    texts = []
    for _ in range(400):
        words = list(base)
        for _ in range(some.randint(0, 6)):
            words[some.randrange(200)] = _words(1, some.randrange(10**9))[0] + "q"
        texts.append(" ".join(words))
    got = similar_documents.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sets = [frozenset(tuple(t.split()[k : k + 5]) for k in range(196)) for t in texts]
    distinct = set(sets)
    links = {s: sum(len(s & o) >= 0.8 * len(s | o) for o in distinct) - 1 for s in distinct}
    want, found = sum(links[s] for s in sets), got.agg(F.sum("n_links")).first()[0]
    assert 0.999 * want <= found <= want


def test_components_of_random_graphs(spark):
    some = random.Random(2)
    edges = {(max(a, b), min(a, b)) for a, b in ((some.randrange(300), some.randrange(300)) for _ in range(260)) if a != b}
    label = list(range(300))
    for _ in range(300):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = similar_documents.components(spark.createDataFrame(sorted(edges), "set_id long, label long"), _folder())
    assert {r.set_id: r.label for r in got.collect()} == {k: v for k, v in enumerate(label) if v != k}


def test_mix_meets_targets(docs, empty):
    documents, takings = mixing.mix_sources(docs, block_words=64)
    rows = documents.collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    taken, target = {}, {}
    for r in rows:
        source = r.key.number
        taken[source], target[source] = taken.get(source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1e-3
    texts = mixing.mixed_texts(docs, documents, takings)
    assert texts.columns == docs.columns
    once = documents.join(docs.groupBy("doc_id").count().where("count = 1"), "doc_id").agg(F.sum("taken")).first()[0]
    repeated = documents.where("doc_id = 51").agg(F.sum("taken")).first()[0]
    none = documents.where("doc_id is null").agg(F.sum("taken")).first()[0]
    assert texts.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == once + repeated + none
    assert mixing.mix_sources(empty)[0].count() == 0


def test_mix_weights_and_limits(spark):
    rows = [(k, f"s{k % 4}", 1000) for k in range(400)] + [(900, "s0", 50_000), (901, None, 70)]
    got = mixing.source_targets(spark.createDataFrame(rows, "doc_id long, source string, size long"), share=0.5).orderBy("number").collect()
    size = {r.source: r.source_size for r in got}
    assert [r.source for r in got] == ["s0", "s1", "s2", "s3", None]
    # Weights 3, 1, 2, 3, 1; the source without a name stops at twice its size and the rest is shared by the others.
    level = (0.5 * sum(size.values()) - 2 * size[None]) / (3 + 1 + 2 + 3)
    assert [r.target for r in got] == pytest.approx([3 * level, level, 2 * level, 3 * level, 140])


def test_mix_blocks_hold_what_the_mix_takes(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 64)
    documents, takings = mixing.mix_sources(docs, block_words=64)
    path = _folder()
    blocks = mixing.write_blocks(docs, documents, takings, path)
    rows = blocks.collect()
    word = re.compile(mixing.WORD)
    texts = {(r.doc_id, len(word.findall(r.text or ""))): word.findall(r.text or "") for r in docs.collect()}
    sizes = {tuple(r.key): r["size"] for r in documents.collect()}
    lengths, shards = [], {}
    for r in rows:
        found = word.findall(r.text)
        assert found == [w for p in r.parts for w in texts[p.doc_id, sizes[tuple(p.key)]][p.first : p.last + 1]]
        assert len({p.key.number for p in r.parts}) == 1
        lengths.append(len(found))
        shards.setdefault(r.shard, []).append((r.place, r.parts[0].key.number))
    sources = documents.select("key.number").distinct().count()
    assert max(lengths) == 64 and sum(n < 64 for n in lengths) <= 3 * sources
    assert len(shards) > 5 and all(sorted(p for p, _ in places) == list(range(1, len(places) + 1)) for places in shards.values())
    assert sum(len({number for _, number in places}) > 1 for places in shards.values()) > len(shards) / 2
    files = spark.read.parquet(path).select("_metadata.file_path", "shard", "place").collect()
    assert len({(r.file_path, r.shard) for r in files}) == len(shards)
    want = {tuple(r.key): r.taken for r in documents.collect()}
    assert {tuple(r.key): r.taken for r in mixing.taken_words(documents, blocks).collect()} == want


def test_mix_takes_each_text_to_one_group_of_shards(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 64)
    documents, takings = mixing.mix_sources(docs, block_words=64)
    groups, shards = {}, {}
    for r in takings.collect():
        groups.setdefault(tuple(r.key), set()).add(r.shard // mixing.GROUP_SHARDS)
        shards.setdefault((tuple(r.key), r.first), []).append(r.shard)
    n_groups = len(set().union(*groups.values()))
    # Only a text that lies across the border of two groups is needed in both.
    assert n_groups > 2 and sum(len(g) > 1 for g in groups.values()) < n_groups * documents.select("key.number").distinct().count()
    repeated = [s for s in shards.values() if len(s) > 1]
    assert repeated and all(len(set(s)) == len(s) for s in repeated)


def test_gram_table_holds_sorted_arrays_once():
    gram, log_p = np.arange(5, 400_000, 3), np.linspace(-9, -1, 133_332, dtype=np.float32)
    table = word_model.GramTable(gram, log_p)
    assert np.shares_memory(table.gram, gram) and np.shares_memory(table.log_p, log_p)
    order = np.random.RandomState(1).permutation(len(gram))
    for found in (table, word_model.GramTable(gram[order], log_p[order])):
        assert (found.logs(gram[order]) == log_p[order].astype(np.float64)).all() and not found.logs(gram + 1).any()


def test_permutation_is_one_for_any_length(spark):
    firsts = set()
    for count in (1, 2, 7, 354, 1000):
        for key in (1, 2):
            row = spark.range(count).select(mixing.permuted(F.col("id"), F.lit(count).cast("long"), F.lit(key)).alias("to"), "id").orderBy("id")
            to = [r.to for r in row.collect()]
            assert sorted(to) == list(range(count))
            if count == 354:
                firsts.add(tuple(to))
                # No mere shift: neighbours do not stay neighbours.
                assert sum((b - a) % count == (to[1] - to[0]) % count for a, b in zip(to, to[1:])) < 10
    assert len(firsts) == 2


def test_archives_round_trip(spark):
    page = "<p>" + "é payload\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "http://a/\r\nb", page), (1, None, page), (2, "u", page), (None, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (1, None, page)]
    path = _folder()
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = warc.resolved(warc.read_records(spark, path)).collect()
    found = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload) for r in got), key=str)
    revisits = {(i, "revisit", 1, page) for i in (0, 2, 3)}
    assert found == sorted([*revisits, *[(1, "response", None, page)] * 2, (4, "response", None, "short"), (5, "response", None, "short"), (6, "response", None, "")], key=str)
    assert {(r.payload_bytes, r.payload_digest) for r in got} == {
        (len(t.encode()), hashlib.sha256(t.encode()).hexdigest()) for t in (page, "short", "")
    }


def test_nearest_vectors_equal_brute_force(spark):
    rows = np.random.RandomState(1).standard_normal((3000, 24)).astype(np.float32)
    rows[100:400] = rows[100]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0])]
    data = [(k, r.tolist()) for k, r in enumerate(rows)] + odd
    index = vector_search.index_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"))
    got = {}
    for r in vector_search.nearest(index, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    found = 0
    for q in range(0, 3000, 20):
        score = (rows.astype(float) * rows[q].astype(float)).sum(axis=1)
        found += len(set(got[q]) & set([k for k in np.lexsort((np.arange(3000), -score)) if k != q][:20]))
    assert len(got) == 150 and found / 3000 > 0.99


def test_nearest_vectors_of_very_different_lengths(spark):
    rows = np.random.RandomState(2).standard_normal((1000, 16)) * 10.0 ** np.random.RandomState(3).randint(-30, 30, 1000)[:, None]
    rows = rows.astype(np.float32)
    index = vector_search.index_vectors(spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<float>"))
    got = {}
    for r in vector_search.nearest(index, F.col("vec_id") % 100 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 1000, 100):
        score = (rows.astype(float) * rows[q].astype(float)).sum(axis=1)
        assert got[q] == [k for k in np.lexsort((np.arange(1000), -score)) if k != q][:5]


def test_url_rules(spark):
    urls = {
        "http://Example.com:80/en/x": None, "http://example.com/en/x?a#b": "example.com/en/", "ftp://www.EXAMPLE.com/en/": "www.example.com/en/",
        "http://notexample.com/en/": "com/", "https://a.net/fr/1": "net/fr/", "https://a.net/fr": None, "http://com": None, "plain": None, None: None, "http://play-casino.org/": None,
    }
    rules = url_rules.prefix_rules(spark, jobs.CRAWL_RULES).unionByName(url_rules.word_rules(spark, ["casino"]))
    pages = spark.createDataFrame([(u, "old") for u in [*urls, "plain"]], "url string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1 and {r.url: r.rule for r in got} == urls
    assert {r.url for r in got if r.verdict == "block"} == {"http://example.com/en/x?a#b", "https://a.net/fr/1", "http://play-casino.org/"}
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_page_text(spark):
    frame = "<html><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>{}<aside>More</aside><form>Mail</form><footer>&copy; us</footer></body></html>"
    article = "<article><h1>T&amp;C {0}</h1><p>One <b>b</b>ig&nbsp;\n text<p>two<div class='ad-box'>Buy</div><section id=comments>Nice!</section></article>"
    plain = "<div class='cookieNotice'>Cookies</div><div class=top>Same on all</div><div><p>Story {0}</p><p>goes on {0}</p></div>"
    rows = [(k, "http://a.org/", frame.format(article.format(k))) for k in range(5)] + [(k, "http://b.org/", frame.format(plain.format(k))) for k in range(10, 15)]
    rows += [(20, None, None), (21, "http://a.org/", ""), (22, "http://c.org/", "<p>cut o<b")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(5)] == [f"T&C {k} One big text two" for k in range(5)]
    assert [got[k] for k in range(10, 15)] == [f"Story {k} goes on {k}" for k in range(10, 15)]
    assert (got[20], got[21], got[22]) == ("", "", "cut o")


def _main_texts(spark, pages: list[str]) -> list[str]:
    rows = [(k, "http://a.org/", page) for k, page in enumerate(pages)]
    return [r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_page_text_of_hosts_with_two_templates(spark):
    pages = [f"<article><p>Story {k}</p></article>" for k in range(4)] + [f"<div class=content><p>Other {k}</p></div>" for k in range(4)]
    assert _main_texts(spark, pages) == [f"Story {k}" for k in range(4)] + [f"Other {k}" for k in range(4)]


def test_page_text_keeps_elements_of_single_pages(spark):
    pages = [f"<div class=top>Same</div><div><p>Story {k}</p>{'<blockquote>Quote</blockquote>' * (k == 2)}</div>" for k in range(5)]
    assert _main_texts(spark, pages) == [f"Story {k}" + " Quote" * (k == 2) for k in range(5)]


def test_page_text_of_blocks_with_the_same_start(spark):
    start = "The same long introduction. " * 10
    pages = [f"<div class=top>Same</div><p>{start}Story {k}</p>" for k in range(4)]
    assert _main_texts(spark, pages) == [f"{start}Story {k}" for k in range(4)]


@pytest.mark.parametrize("around", ["<article class='post has-sidebar'>{}</article>", "<div class='layout with-comments'><article>{}</article></div>", "<form><div>{}</div></form>"])
def test_page_text_inside_elements_with_frame_words(spark, around):
    pages = [around.format(f"<p>A long story {k}</p><div class=sidebar>More</div>") for k in range(4)]
    assert _main_texts(spark, pages) == [f"A long story {k}" for k in range(4)]


def test_chat_round_trip_and_parts(spark):
    # Made-up turns, some of them with the template's own control strings.
    said = [(1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nhi <<|| <"), (1, 1, "us\ner", "é<|im_end|>"), (1, 3, None, None), (2, 1, "assistant", ""), (None, 1, "assistant", "x")]
    rows = {r.conv_id: r for r in chat.transcript_digests(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()}
    turns = "us\ner\né<|im_end|>\nassistant\n" + said[0][3] + "\n\n\n"
    assert (rows[1].n_turns, rows[1].turns_sha256) == (3, hashlib.sha256(turns.encode()).hexdigest())
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (len(said[0][3]), hashlib.sha256(said[0][3].encode()).hexdigest())
    parts = [("text", "see ", None, None), ("image", None, "a.png", None), ("odd", None, "b.bin", 7), ("audio", None, "c.wav", None)]
    one = chat.format_conversations(spark.createDataFrame([(1, 1, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PART}")).first()
    assert one.formatted == "<|im_start|>user\nsee <|image|><|document|><|audio|><|im_end|>\n"
    assert [a.reference for a in one.attachments] == ["a.png", "b.bin", "c.wav"] and one.attachment_tokens == 576 + 7 + 750


def test_quality_separates_held_out_labels(spark, mid_dir):
    judged = jobs.document_quality(spark, mid_dir)
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet")).where("toxic = 0")
    kept = {r.quality: r.kept for r in judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


@pytest.fixture(scope="module")
def large_dir(mid_dir):
    return os.path.join(os.path.dirname(mid_dir), "sf0.1")


def test_quality_drops_toxic_passages_in_fluent_text(spark, large_dir):
    judged = jobs.document_quality(spark, large_dir).join(spark.read.parquet(os.path.join(large_dir, "labels.parquet")), "doc_id").cache()
    kept = {(r.quality, r.toxic): r.kept for r in judged.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1, 0] > 0.98 and kept[1, 1] < 0.5 and kept[0, 0] < 0.1
    short = judged.where("n_bytes < 200 and n_words > 0").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).where("quality = 0")
    assert short.first().kept < 0.5


def _trigram_perplexity(trusted: list[str], text: str) -> float:
    """Interpolated modified Kneser-Ney, written out with dictionaries."""
    seen = Counter(w for t in trusted for w in t.split())
    own = {w for w, n in seen.items() if n * word_model.SYMBOL_SHARE >= seen.total()}
    marked = lambda t: ["<s>", "<s>", *[w if w in own else "<rare>" for w in t.split()], "</s>"]
    counts = {3: Counter(tuple(w[i - 2 : i + 1]) for w in map(marked, trusted) for i in range(2, len(w)))}
    for k in (2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts = {}
    for k, c in counts.items():
        n = Counter(c.values())
        discounts[k] = [0.5, 0.5, 0.5]
        if n[1] and n[2]:
            y = n[1] / (n[1] + 2 * n[2])
            raw = [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3] if n[3] else 1.0]
            discounts[k] = [min(max(d, 0.05), j + 0.95) for j, d in enumerate(raw)]

    def p(gram: tuple) -> float:
        k = len(gram)
        if k == 0:
            return 1 / (len(own) + 2)
        after = {g: n for g, n in counts[k].items() if g[:-1] == gram[:-1]}
        if not after:
            return p(gram[1:])
        d = lambda n: discounts[k][min(n, 3) - 1]
        held = after[gram] - d(after[gram]) if gram in after else 0
        return (held + sum(map(d, after.values())) * p(gram[1:])) / sum(after.values())

    # Which of the rare words it is: discounted like n-grams, the rest shared by the known and one unknown.
    rare = {w: n for w, n in seen.items() if w not in own}
    n = Counter(rare.values())
    y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else None
    raw = [0.5] * 3 if y is None else [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3] if n[3] else 1.0]
    less = {w: min(max(raw[min(c, 3) - 1], 0.05), min(c, 3) - 0.05) if y else 0.5 for w, c in rare.items()}
    share = lambda w: (rare.get(w, 0) - less.get(w, 0) + (sum(less.values()) or 1) / (len(rare) + 1)) / (sum(rare.values()) or 1)
    w = marked(text)
    logs = [np.log(p(tuple(w[i - 2 : i + 1]))) for i in range(2, len(w))] + [np.log(share(x)) for x in text.split() if x not in own]
    return float(np.exp(-sum(logs) / (len(w) - 2)))


@pytest.mark.parametrize("busy, symbols", [(1, 4000), (30, 4000), (1_000_000, 4000), (30, 11), (1, 5)])
def test_word_perplexity_equals_brute_force(spark, monkeypatch, busy, symbols):
    monkeypatch.setattr(word_model, "BUSY", busy)
    monkeypatch.setattr(word_model, "SYMBOL_SHARE", symbols)
    some = random.Random(5)
    trusted = [" ".join(some.choices("abcdefghij", range(1, 11), k=30)) for _ in range(12)]
    texts = [trusted[0], " ".join(reversed(trusted[1].split())), "a b unseen c a", "j", "unseen", "j"]
    model = word_model.fit(spark.createDataFrame([(t,) for t in trusted], "text string"), _folder())
    rows = spark.createDataFrame([(texts.index(t), t) for t in texts] + [(9, "?!"), (10, None)], "text_key long, text string")
    got = {r.text_key: r.word_perplexity for r in word_model.text_logs(rows, model, _folder()).collect()}
    assert got == pytest.approx({k: _trigram_perplexity(trusted, texts[k]) for k in range(5)})


def test_pipeline_stages_take_odd_and_empty_documents(spark, docs, empty, odd_dir):
    for given in (docs, empty):
        rows = given
        for name, stage in corpus_pipeline.STAGES:
            path = _folder()
            stage(spark, rows, odd_dir).write.parquet(path)
            rows = spark.read.parquet(path)
            if name != corpus_pipeline.STAGES[-1][0]:
                assert rows.columns == corpus_pipeline.COLUMNS
            if name == "near copies" and given is docs:
                assert {r.doc_id for r in rows.collect()} & {5, 50, 51} <= {5}
        assert (rows.count() > 0) == (given is docs)


def test_benchmark_items_without_an_id(spark):
    """Their words count as hit; the list names only items that have an id."""
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two three"), ("b", "three four")], "item_id string, text string")
    found = decontaminate.find_passages(docs, items).first()
    assert (found.n_hit, found["items"]) == (3, ["b"])


def test_urls_with_clashing_columns(spark):
    pages = spark.createDataFrame([("http://a.com/x", 1, "y")], "url string, best int, token string")
    judged = url_rules.judge_urls(pages, url_rules.prefix_rules(spark, [("block", "com", "/")])).first()
    assert (judged.best, judged.token, judged.verdict, judged.rule) == (1, "y", "block", "com/")
