"""Corpus operators against brute force, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from playmart.llm import (
    columns, contamination, main_text, mixture, page_archive, passages, quality_model, quality_rules, sharding, simhash, token_totals,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOCAB = ["on", "the", "river", "a", "Boat", "went", "slowly", "past", "grünes", "Tal", "and", "then", "7", "back,", "home."]


def made_up(seed: int = 3, n: int = 160) -> list[tuple]:
    """Invented rows: random texts with shared passages, copies, blanks, nulls and repeated keys."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(VOCAB, k=70))
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(VOCAB, k=rng.choice([1, 4, 30, 120, 400])))
        if i % 7 == 0:
            text = f"{text}\n{passage}\t {text[: i * 3]}"
        if i % 11 == 0 and rows:
            text = rng.choice(rows)[1]
        rows.append((i, text, "en", f"s{i % 4}" if i % 3 else "s0", 0))
    odd = [(None, rows[7][1], None, None, None), (n, None, "en", None, 0), (n + 1, "", "en", "s1", 0), (n + 2, " \t\n", "en", "s9", 0)]
    return [*rows, *odd, rows[5], rows[5], (6, "another text under a used key", "de", "s1", 0), (n + 3, "word " * 30_000, "en", "s0", 0)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_rule_measures_match_a_plain_count(docs, rows):
    def expected(key, text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return key, len(words), sum(map(len, words)), 0, len(lines), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.judge(docs).select("doc_id", *quality_rules.MEASURES).collect()
    assert Counter(map(tuple, got)) == Counter(expected(r[0], r[1]) for r in rows)


def test_policies_and_ablations_come_from_failure_bits(spark):
    rule = {name: 1 << i for i, name in enumerate(quality_rules.RULES)}
    ledger = spark.createDataFrame(
        [(0,), (0,), (rule["symbols"],), (rule["symbols"] | rule["too_short"],), (rule["too_short"],)], "failed_rules long"
    )
    assert ledger.where(quality_rules.passes("base-1")).count() == 3
    got = {r["rule"]: tuple(r)[1:] for r in quality_rules.ablations(ledger, "full-1").collect()}
    assert got["symbols"] == (2, 1, 2, 3)
    assert got["too_short"] == (2, 1, 2, 3)
    assert got["word_length"] == (0, 0, 2, 2)


def test_shards_are_even_and_hold_the_mixture(docs, rows):
    got = [r.asDict() for r in sharding.interleaved_shards(docs, 6).collect()]
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((r[0], r[1]) for r in rows)
    slots = {k: sorted(r["slot"] for r in got if r["shard"] == k) for k in range(6)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in {r["source"] for r in got}:
        held = [sum(r["source"] == source and r["shard"] == k for r in got) for k in range(6)]
        assert max(held) - min(held) <= 2


def _filled(sizes: dict, weights=(5, 2, 1)) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    targets, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full) or 1
        targets = {s: 2 * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and targets[s] > 2 * sizes[s]}
        if not above:
            return targets
        full |= above


def test_mixture_meets_its_targets(docs, rows):
    got = [r.asDict() for r in mixture.plan_mixture(docs).collect()]
    assert Counter(r["size"] for r in got) == Counter(len(WORD.findall(r[1] or "")) for r in rows)
    sizes = Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
    for source, target in _filled(dict(sizes)).items():
        own = [r for r in got if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target)
        assert own[0]["source_size"] == sizes[source]
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
    assert all(r["taken"] == r["size"] * len(r["due"]) and len(r["due"]) <= 2 for r in got)
    assert all(0 <= t <= 1 for r in got for t in r["due"])


def test_due_time_inverts_the_integrated_schedule(spark):
    grid = spark.createDataFrame([(t / 20, g / 4) for t in range(1, 21) for g in range(-4, 4)], "t double, g double")
    demand = (1 - F.col("g")) * F.col("t") + F.col("g") * F.col("t") * F.col("t")
    off = grid.select(F.max(F.abs(mixture.due_time(demand, F.col("g")) - F.col("t")))).first()[0]
    assert off < 1e-7


def test_training_order_repeats_rows_as_planned(docs):
    planned = Counter()
    for r in mixture.plan_mixture(docs).collect():
        planned[r["doc_id"], r["text"]] += len(r["due"])
    got = mixture.training_order(docs)
    assert got.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == +planned


def test_archive_gives_every_record_back(spark, tmp_path):
    long = "<p>größer</p>" * 20
    pages = [(3, "http://a/3", long), (1, "http://a/1 x\r\ny", long), (2, None, long), (4, "u", "tiny"), (5, "v", "tiny"), (6, "w", None), (None, "n", long), (7, "z", "\r\n\r\nWARC/1.1")]
    path = str(tmp_path / "archive")
    page_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = page_archive.read_archive(spark, path)
    got = {r["key"]: r for r in records.collect()}
    assert {k: bytes(r["payload"]) for k, r in got.items()} == {p[0]: (p[2] or "").encode() for p in pages}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items() if r["refers_to"]} == {k: ("revisit", 1) for k in (None, 2, 3)}
    assert all(r["payload_digest"] == hashlib.sha256(bytes(r["payload"])).hexdigest() for r in got.values())
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    page_archive.write_warc_files(records.coalesce(1), str(tmp_path / "warc"))
    raw = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("part-*"))
    found = 0
    while raw:
        header, _, rest = raw.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
        raw, found = rest[length + 4 :], found + 1
    assert found == len(pages)


def test_damaged_payloads_are_noticed(spark, tmp_path):
    path = str(tmp_path / "archive")
    page_archive.write_archive(spark.createDataFrame([(1, "u", "x" * 200)], "page_id long, url string, html string"), path)
    spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other")).write.parquet(f"{path}-2/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{path}-2/headers")
    with pytest.raises(Exception, match="does not match its digest"):
        page_archive.read_archive(spark, f"{path}-2").select("payload_bytes").collect()


def test_repeated_passages_go_word_for_word(docs, rows):
    texts = [(r[0], WORD.findall(r[1] or "")) for r in rows]
    first: dict = {}
    for key, words in texts:
        for i in range(len(words) - 49 if key is not None else 0):
            window = tuple(words[i : i + 50])
            first[window] = min(first.get(window, key), key)
    expected = []
    for key, words in texts:
        gone = set()
        for i in range(len(words) - 49 if key is not None else 0):
            if first[tuple(words[i : i + 50])] < key:
                gone.update(range(i, i + 50))
        expected.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sum(e[2] for e in expected) > 1000
    assert Counter(map(tuple, passages.without_repeats(docs).collect())) == Counter(expected)


def test_benchmark_items_are_found_by_containment(spark, docs, rows):
    items = [(1, " ".join(rows[7][1].split()[5:40]).upper()), (2, "never seen words in this order here"), (3, "a"), (4, None), (5, ""), (1, rows[9][1])]
    bench = spark.createDataFrame([*items, items[0]], "item_id long, text string")

    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    expected = Counter()
    for r in rows:
        own = shingles(r[1])
        for key, text in items:
            wanted = shingles(text)
            if wanted and len(own & wanted) >= 0.8 * len(wanted):
                expected[r[0], key, len(own & wanted)] += 1
    got = contamination.contained_items(docs, bench)
    assert {(r["doc_id"], r["item_id"], r["n_shared"]) for r in got.collect()} == set(expected)
    clean = contamination.without_items(docs, bench)
    leaky = {r["doc_id"] for r in got.collect()}
    assert clean.columns == docs.columns
    assert clean.count() == sum(1 for r in rows if not any(len(shingles(r[1]) & shingles(t)) >= 0.8 * len(shingles(t)) for _, t in items if shingles(t)))
    assert leaky


def _plain_fingerprint(text) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(fps: list[int], radius: int) -> list[int]:
    label = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fps):
            low = min(label[j] for j, b in enumerate(fps) if (a ^ b).bit_count() <= radius)
            changed |= low != label[i]
            label[i] = low
    return label


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    fps = [_plain_fingerprint(r[1]) for r in rows]
    label = _groups(fps, 3)
    name = {g: min((r[0] for r, x in zip(rows, label) if x == g and r[0] is not None), default=None) for g in set(label)}
    expected = Counter((r[0], f"{fp:016x}", name[g]) for r, fp, g in zip(rows, fps, label))
    got = simhash.near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id")
    assert Counter(map(tuple, got.collect())) == expected
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(name.values())


def test_masks_cover_every_triple_of_bits():
    for among in ((1 << 64) - 1, 0x0F0F_00FF_1234_5678):
        bits = [b for b in range(64) if among >> b & 1]
        masks = simhash.covering_masks(3, among)
        assert all(
            any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for i, a in enumerate(bits) for j, b in enumerate(bits[i:]) for c in bits[i + j :]
        )


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 5)
    rng = random.Random(5)
    fps = {0}
    for centre in (0, rng.getrandbits(63)):
        for _ in range(60):
            fps.add(centre ^ sum(1 << b for b in rng.sample(range(63), rng.choice([1, 2, 4, 6]))))
    fps = sorted(fps)
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    label = list(range(len(fps)))
    at = {f: i for i, f in enumerate(fps)}
    for _ in fps:
        for a, b in links:
            label[at[a]] = label[at[b]] = min(label[at[a]], label[at[b]])
    assert label == _groups(fps, 3)


def test_page_text_without_its_surroundings():
    page = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><nav><ul><li><a href="/">Start</a></ul></nav>
      <div class="ad">Buy now, cheap and good and cheap!</div><form><article><header><h1>Head &amp; line</h1></header>
      <p>A first paragraph,<br>long enough &ndash; with   blanks.<p>Short.</p><script>var t="</p>";</script></article></form>
      <section id="comments"><article class="comment"><p>A reader says a lot of things here, and then some more.</p></article></section>
      <footer>All rights kept by someone or other.</footer></body></html>"""
    assert main_text.main_text(page) == "Head & line\n\nA first paragraph, long enough – with blanks.\n\nShort."
    for broken in (None, "", "<", "<p", "<!--", "<![if x]>", "<script>x", "&#x;", "</p></div>"):
        assert main_text.main_text(broken) == ("&#x;" if broken == "&#x;" else "<" if broken == "<" else "")


def test_head_ends_without_its_end_tag():
    text = "<p>A paragraph of the page.</p><p>And another one.</p>"
    for head in ("<head>", "<head><meta charset=utf-8><title>Not shown</title><style>p{}</style><noscript><img src=x></noscript>\n"):
        for body in (f"<body><article>{text}</article>", f"<article>{text}</article></body>", text, f"<custom-page>{text}"):
            assert main_text.main_text(f"<!DOCTYPE html><html>{head}{body}</html>") == "A paragraph of the page.\n\nAnd another one."
    assert main_text.main_text("<head><title>Not shown</title>Plain text") == "Plain text"


def test_articles_in_several_parts_stay_whole():
    """Pages made up for the test, whose text is split over nested and sibling elements."""
    long = [f"Paragraph {i} " + "of the story goes on for quite a while " * 4 for i in range(8)]
    texts = ["The title", "A lead of one sentence, which opens the story.", *[" ".join(x.split()) for x in long]]
    head, blocks = f"<h1>{texts[0]}</h1><p>{texts[1]}</p>", [f"<p>{x}</p>" for x in long]
    menu = "<nav><ul><li><a href=/>Home</a></li><li><a href=/a>News</a></li></ul></nav>"
    for inner in ("div", "section", "blockquote"):
        nested = f"{head}<{inner}>{''.join(blocks)}</{inner}>"
        split = f"<{inner}>{head}{''.join(blocks[:6])}</{inner}><{inner}>{''.join(blocks[6:])}</{inner}>"
        pages = [f"<{outer}>{body}</{outer}>" for outer in ("article", "main") for body in (nested, split)]
        for page in (*pages, split, f"<main>{head}<article>{''.join(blocks)}</article></main>"):
            assert main_text.main_text(f"<body>{menu}{page}<footer>Imprint</footer>").split("\n\n") == texts
    articles = f"<article>{head}{''.join(blocks[:6])}</article><article>{''.join(blocks[6:])}</article>"
    assert main_text.main_text(f"<body>{menu}{articles}").split("\n\n") == texts
    beside = f"<div>Monday</div><article>{head}{''.join(blocks)}</article><div>To the top</div>"
    assert main_text.main_text(f"<body>{menu}{beside}").split("\n\n") == texts


def test_quality_scores_on_held_out_rows(spark):
    rng = random.Random(9)
    texts = [(i, " ".join(w + "###" * (i % 2) for w in rng.choices(VOCAB, k=rng.randint(20, 90)))) for i in range(400)]
    docs = spark.createDataFrame([*texts, (None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in texts] + [(401, None)], "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    scored = docs.select("doc_id", quality_model.quality_score(F.col("text"), model).alias("s"), quality_model.in_held_out_fold(F.col("doc_id")).alias("h")).collect()
    held_out = [r for r in scored if r["h"] and r["doc_id"] < 400]
    assert 60 < len(held_out) < 140
    assert all((r["s"] > 0.5) == (r["doc_id"] % 2 == 0) for r in held_out)
    assert all(0 <= r["s"] <= 1 for r in scored)
    flipped = labels.withColumn("quality", F.when(quality_model.in_held_out_fold(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert np.allclose(quality_model.train(docs, flipped).means, model.means)
    alone = quality_model.train(docs, labels.where("quality = 1"))
    assert alone.scores(np.zeros((1, len(quality_model.FEATURES))))[0] > 0.9


def test_token_totals_follow_signed_changes(spark, tmp_path):
    vocabulary, path = token_totals.default_vocabulary(), str(tmp_path / "totals")
    first = [("a", "en", "one two three"), ("a", "en", None), ("b", None, "vier fünf")]
    frame = lambda rows: spark.createDataFrame(rows, "source string, lang string, text string")
    signed = lambda rows, sign: token_totals.changes(frame(rows), sign, "v1", vocabulary)
    assert token_totals.commit(signed(first, 1), path, "load")
    assert not token_totals.commit(signed(first, 1), path, "load")
    before = {r["source"]: tuple(r)[3:] for r in token_totals.totals(spark, path).collect()}
    assert before["a"] == (2, 3, 13)
    revised = signed([first[0]], -1).unionByName(signed([("a", "en", "one two")], 1)).unionByName(signed([first[2]], -1))
    assert token_totals.commit(revised, path, "monday")
    assert [tuple(r) for r in token_totals.totals(spark, path).collect()] == [("a", "en", "v1", 2, 2, 7)]
    # A second attempt at a batch, and one that broke off, change nothing.
    rows = spark.read.parquet(path).where("batch = 'load'")
    spark.createDataFrame(rows.withColumn("attempt", F.lit("zz")).collect(), rows.schema).write.mode("append").parquet(path)
    spark.createDataFrame(rows.withColumn("attempt", F.lit("00")).limit(1).collect(), rows.schema).write.mode("append").parquet(path)
    assert [tuple(r) for r in token_totals.totals(spark, path).collect()] == [("a", "en", "v1", 2, 2, 7)]


CLASHES = ["row", "key", "group", "hash", "size", "fp", "id_a", "shard", "range", "before", "x"]


@pytest.mark.parametrize("empty", [False, True])
def test_clashing_columns_and_empty_tables(spark, docs, empty):
    wide = docs.select("*", *[F.lit("mine").alias(c) for c in CLASHES]).where(F.lit(not empty))
    items = spark.createDataFrame([(1, "the river a")], "item_id long, text string")
    n = 0 if empty else docs.count()
    assert quality_rules.judge(wide).count() == n
    assert sharding.interleaved_shards(wide, 4).count() == n
    assert mixture.plan_mixture(wide).count() == n
    assert mixture.training_order(wide).columns == wide.columns
    assert (mixture.training_order(wide).count() == 0) == empty
    assert passages.without_repeats(wide).count() == n
    assert contamination.without_items(wide, items.limit(0)).count() == n
    assert simhash.one_of_each_group(wide).columns == wide.columns
    assert simhash.near_duplicate_groups(wide).count() == n
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.train(wide, labels)
    scores = wide.select(quality_model.quality_score(F.col("text"), model).alias("s")).distinct().collect()
    assert [r["s"] for r in scores] == ([] if empty else [0.5])
    assert wide.select(columns.count_words(F.col("text"))).count() == n
