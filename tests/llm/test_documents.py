"""Near duplicates, packing, mixing, URL filter, token counts, quality,
secrets and model scores on small rows, against plain statements of the rule."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sahmflow.llm import lm_scores, near_dedup
from sahmflow.llm.components import connected_components
from sahmflow.llm.jobs import document_secrets, guessed_words, packed_documents
from sahmflow.llm.lm_scores import fit_pair_models, score_documents
from sahmflow.llm.mixing import mix_sources, source_targets
from sahmflow.llm.near_dedup import drop_near_duplicates, near_duplicates
from sahmflow.llm.packing import best_fit, pack_documents
from sahmflow.llm.quality import fit_quality, keep_good, score_quality
from sahmflow.llm.secret_scan import COMMON_RANKS, _patterns, find_secrets, guess_cost, redact, redact_secrets, scan_secrets
from sahmflow.llm.token_counts import count_tokens
from sahmflow.llm.url_filter import filter_urls

DOCUMENTS = "doc_id long, text string, source string, id string, bands int, size int"


def _documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Rows with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, text, source(i), "x", 1, 2) for i, text in enumerate(texts)], DOCUMENTS)


def _words(seed: int, count: int) -> list[str]:
    return [f"w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(count)]


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _components(texts) -> list[int]:
    """The smallest linked document of every document, by comparing all pairs."""
    sets, group = [_shingles(text) for text in texts], list(range(len(texts)))
    for i, left in enumerate(sets):
        for j in range(i):
            common = len(left & sets[j])
            if common and 100 * common >= 75 * len(left | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("bucket", [near_dedup.BUCKET, 4])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(near_dedup, "BUCKET", bucket)
    monkeypatch.setattr(near_dedup, "STRAY_BLOCK", 8)
    texts = [None, "", " \n\t", "One two", "one TWO", "one two three four five", "Straße É x y z", "straße É x y z"]
    for group in range(4):
        base = _words(group, 60 + 20 * group)
        for copy in range(25):  # drifts away from the first text step by step
            base = list(base)
            if copy % 2:
                base[random.Random(copy).randrange(len(base))] = f"new{group}-{copy}"
            texts.append(" ".join(base))
    texts += [" ".join(_words(99, 30_000)), " ".join(_words(99, 30_000)) + " end", "a " * 50]
    rows = near_duplicates(_documents(spark, texts)).collect()
    got = {row.doc_id: row for row in rows}
    assert len(rows) == len(texts)
    assert [got[i].component_id for i in range(len(texts))] == _components(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(_shingles(text)) for text in texts]
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_dropping_near_duplicates_keeps_one_of_each_group_and_all_columns(spark):
    texts = ["a b c d e f", "A b c d e f", None, None, "x y"]
    documents = _documents(spark, texts)
    repeated = documents.union(documents.where("doc_id = 0")).union(documents.select(F.lit(None), *documents.columns[1:]).limit(1))
    kept = drop_near_duplicates(repeated)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.where("doc_id IS NOT NULL").collect()) == [0, 2, 3, 4]
    assert kept.where("doc_id IS NULL").count() == 1


def test_copies_of_linked_texts_give_one_link(spark):
    base = _words(3, 60)
    texts = [" ".join(base), " ".join([*base[:-1], "changed"])]
    copies = spark.createDataFrame([(i % 2, texts[i % 2]) for i in range(80)], "id long, text string")
    pairs = spark.createDataFrame([(0, 1)], "low long, high long")
    assert [tuple(row) for row in near_dedup._confirmed_links(pairs, copies, 5, 75).collect()] == [(0, 1)]


def test_columns_may_have_the_names_used_inside(spark):
    documents = _documents(spark, ["a b c d e f", "A b c d e f", "x y"]).withColumns(
        {name: F.lit(name) for name in ("_block", "_word0", "_probe", "_touched", "_possible")}
    )
    assert {row._block + row._word0 + row._touched for row in drop_near_duplicates(documents).collect()} == {"_block_word0_touched"}
    assert drop_near_duplicates(documents).columns == documents.columns


def test_components_of_a_path_a_hub_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (5, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {row.node: row.component for row in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert len(found) == 81


def test_packing_keeps_every_word_within_capacity_and_copies_apart(spark):
    sizes = [0, None, 5, 100, 101, 350, *(1 + i * 37 % 90 for i in range(200))]
    rows = [(i, size, f"s{i % 2}" if i % 7 else None, f"c{i // 3}" if i % 5 else None) for i, size in enumerate(sizes)]
    documents = spark.createDataFrame(rows, "doc_id long, size int, source string, cluster string")
    packed = pack_documents(documents, capacity=100, per_source=4).collect()
    total, bins = Counter(), defaultdict(list)
    for row in packed:
        total[row.doc_id] += row.size
        if row.sequence_id is not None:
            bins[row.sequence_id].append(row)
    assert total == Counter({i: size or 0 for i, size in enumerate(sizes)})
    for held in bins.values():
        held.sort(key=lambda row: row.offset)
        assert [row.offset for row in held] == [sum(x.size for x in held[:i]) for i in range(len(held))]
        assert sum(row.size for row in held) <= 100
        clusters = [rows[row.doc_id][3] for row in held if rows[row.doc_id][3]]
        assert len(clusters) == len(set(clusters))
        assert max(Counter(rows[row.doc_id][2] for row in held).values()) <= 4


def test_best_fit_takes_the_tightest_sequence_that_is_allowed():
    # 7 and 6 open two sequences with 3 and 4 left. The tightest for 3 holds its copy already.
    placed = best_fit([(7, "a", "x"), (6, "b", "y"), (3, "c", "x"), (1, "a", None)], capacity=10, per_source=1)
    assert placed == [(0, 0), (1, 0), (1, 6), (1, 9)]


def test_mix_reaches_its_targets(spark):
    texts = ["w " * (1 + i * 7919 % 300) for i in range(900)] + [None, ""]
    documents = _documents(spark, texts, lambda i: None if i % 10 == 0 else "hot" if i % 3 else f"s{i % 4}")
    rows = mix_sources(documents).collect()
    assert len(rows) == len(texts)
    taken, sources = Counter(), {}
    for row in rows:
        taken[row.source] += row.taken
        sources[row.source] = (row.source_size, row.target)
        assert row.taken == row.copies * row.size <= 2 * row.size
    # Share out word for word until no source is above twice its size.
    order = sorted(sources, key=lambda source: (source is None, source))
    weight = {source: (5, 2, 1)[place % 3] for place, source in enumerate(order)}
    full: set = set()
    while True:
        left = 1.5 * sum(size for size, _ in sources.values()) - sum(2 * sources[s][0] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 2 * sources[s][0] + 1e-6}
        if not over:
            break
        full |= over
    for source, (size, target) in sources.items():
        assert target == pytest.approx(2 * size if source in full else level * weight[source])
        assert abs(taken[source] - target) <= 0.01 * target + 10
    assert set(rows) == set(mix_sources(documents.repartition(7)).collect())


def test_targets_of_empty_sources(spark):
    sizes = spark.createDataFrame([("a", 0), ("b", 0)], "source string, source_size long")
    assert [row.target for row in source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()] == [0, 0]


def test_url_filter(spark):
    urls = [
        "https://A.Example.com/x/?q=1", "http://a.example.com/x#top", "a.example.com/x", None, "http://b.org", "http://b.org/",
        "ftp://shop.com/de/1", "http://notcom/de/", "http://x.shop.com/fr/de/", "http://Éa.net/p//",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://a.example.com/x",), ("http://b.org/",), (None,), ("http://Éa.net/p",)], "url string")
    rules = [("com/", "allow"), ("com/de/", "block"), ("org/", "allow")]
    rows = {row.page_id: row for row in filter_urls(pages, listed, rules).collect()}
    assert [rows[i].host for i in range(10)] == [
        "a.example.com", "a.example.com", "", "", "b.org", "b.org", "shop.com", "notcom", "x.shop.com", "Éa.net",
    ]
    assert [rows[i].path for i in (0, 1, 4, 5)] == ["/x/", "/x", "", "/"]
    assert [rows[i].rule for i in range(10)] == ["com/", "com/", None, None, None, "org/", "com/de/", None, "com/", None]
    assert [i for i in rows if rows[i].listed] == [i for i in rows if i in (0, 1, 4, 5, 9)]
    assert {i for i in rows if rows[i].verdict == "block"} == {4, 6, 9}
    assert filter_urls(pages, listed.limit(0), rules).where("listed").count() == 0


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [
        None, "", " ", "  a  b c", "a ▁ b", "▁x y", "x\n y z\t", "é ö 中 文 x", "end ", "<s> </s> <unk>", "🙂 a", "long " * 40_000, "x" * 20_000,
    ]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = {row.doc_id: row for row in count_tokens(_documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        wanted = len(library.encode(text or ""))
        assert (rows[i].n_tokens, rows[i].n_bytes) == (wanted, len((text or "").encode())), repr(text)[:40]
        assert rows[i].over_limit == (wanted > 4096)


def test_near_copies_are_packed_into_different_sequences(spark, scratch_dir):
    base = _words(5, 100)
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (0, 99)] + [" ".join(_words(6, 100)), None, None]
    _documents(spark, texts, lambda i: f"s{i}").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {row.doc_id: row.sequence_id for row in packed_documents(spark, scratch_dir).where("doc_id < 3").collect()}
    assert len(rows) == 3 and rows[0] != rows[1]


def test_quality_tells_good_from_bad_and_survives_missing_labels(spark):
    good = [" ".join(random.Random(i).choices(["river", "house", "walks", "slowly", "green", "morning"], k=80)) for i in range(60)]
    bad = [" ".join(random.Random(i).choices(["BUY!!", "$$$", "click>>", "win###"], k=80)) for i in range(60)]
    documents = _documents(spark, [text for pair in zip(good, bad, strict=True) for text in pair] + ["", None])
    labels = documents.where("doc_id < 80").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = fit_quality(documents, labels)
    scores = {row.doc_id: row for row in score_quality(documents, model).collect()}
    assert [scores[i].predicted for i in range(80, 120)] == [1, 0] * 20
    assert all(0 <= row.score <= 1 for row in scores.values()) and len(scores) == 122
    kept = keep_good(documents, model)
    assert kept.columns == documents.columns and {row.doc_id for row in kept.where("doc_id < 120").collect()} == set(range(0, 120, 2))
    many = spark.range(50_000).select((F.col("id") + 1000).alias("doc_id"), F.lit(0).alias("quality"))
    first = many.orderBy(F.xxhash64("doc_id")).limit(20).select("doc_id", F.concat(F.lit("BUY!! $$$ "), "doc_id").alias("text"))
    others = documents.select("doc_id", "text").where("doc_id < 80 AND doc_id % 2 = 0")
    wanted = fit_quality(others.union(first), labels.union(first.select("doc_id", F.lit(0))).where("quality = 1 OR doc_id >= 1000"), most_rows=20)
    assert fit_quality(others.union(first), labels.where("quality = 1").union(many), most_rows=20).bad == wanted.bad != b""
    untrained = fit_quality(documents, labels.where("quality = 1"))
    assert {row.score for row in score_quality(documents, untrained).collect()} == {0.5}


def test_a_very_long_text_leaves_room_for_other_examples(spark):
    texts = [" ".join(random.Random(i).choices(["river", "house"] if i % 2 else ["BUY!!", "$$$"], k=80)) for i in range(40)]
    documents = _documents(spark, texts)
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    first = documents.orderBy(F.xxhash64("doc_id")).first()["doc_id"]
    for size in (19_900, 30_000):  # fills the sample almost alone, and doesn't fit it
        long = documents.withColumn("text", F.when(F.col("doc_id") == first, F.repeat(F.lit("x"), F.lit(size))).otherwise(F.col("text")))
        model = fit_quality(long, labels, most_bytes=20_000)
        wanted = fit_quality(documents.where(F.col("doc_id") != first), labels, most_bytes=20_000)
        assert model.good == wanted.good != b"" and model.bad == wanted.bad != b""


def test_secrets_by_format_and_by_guess_cost(spark):
    # All credentials here are made up for the test.
    text = (
        "é password: 'abcdefghijkl' API_KEY=short token=token: abcdefghijklmn AKIAABCDEFGHIJKLMN AKIASHORT "
        "0123456789abcdef0 pwd: kV9$xQ2!mZ7p passphrase is complicated password is Summer2024"
    )
    ranks = guessed_words()
    spans = find_secrets(text, ranks=ranks)
    assert [(kind, text[start:end]) for kind, start, end in spans] == [
        ("assign", "password: 'abcdefghijkl"), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef0"), ("guess", "kV9$xQ2!mZ7p"),
    ]
    assert redact(text, spans).count("[secret]") == 4 and "kV9" not in redact(text, spans)
    easy, hard = ("password1234", "Summer2024!", "aaaaaaaaaaaa", "qwertyuiop"), ("xK9#mQ2$vL7p", "t7Gq0ZpLw3Ra")
    assert max(map(guess_cost, easy)) < 10 <= min(map(guess_cost, hard))
    documents = _documents(spark, [text, None, ""])
    rows = {row.doc_id: row for row in scan_secrets(documents, ranks=ranks).collect()}
    assert [len(rows[i].spans) for i in range(3)] == [4, 0, 0] and rows[1].redacted is None
    cleaned = redact_secrets(documents)
    assert cleaned.columns == documents.columns and cleaned.where("text LIKE '%[secret]%'").count() == 1


def test_the_cost_alone_decides_on_values_in_context():
    # All credentials here are made up for the test.
    ranks = guessed_words()
    hard = ("pwd: 739104628815", "passphrase: kqzvxw-pjtrmn", "password is tHq-wzrk-vbpd")
    easy = ("passphrase is complicated", "the secret is understanding", "pwd: 123412341234", "pwd: 19990101", "password: ************")
    assert [len(find_secrets(text, ranks=ranks)) for text in (*hard, *easy)] == [1] * len(hard) + [0] * len(easy)


def test_guess_cost_is_that_of_the_cheapest_segmentation():
    def cheapest(value, at=0):
        """Every way to cut a value, one after the other."""
        if at == len(value):
            return 0.0
        cuts = [(end, cost + 0.3) for start, end, cost in _patterns(value, COMMON_RANKS) if start == at]
        return min(cost + cheapest(value, end) for end, cost in [(at + 1, 1.0), *cuts])

    for value in ("love2004x", "qwe123abc", "aaaa-test", "P4ssword", "zkqv", "19990102", "", "xyzxyzxyz1"):
        assert guess_cost(value) == pytest.approx(cheapest(value))


def test_secret_report_columns(spark, tmp_path):
    # All credentials here are made up for the test.
    text = "é token=abcdefghijkl AKIAABCDEFGHIJKLMN pwd: kV9$xQ2!mZ7p"
    _documents(spark, [text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    first, second = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    known = "assign:2:20,access:21:39"
    assert (first.n_assign, first.n_access, first.n_hex, first.spans) == (1, 1, 0, f"{known},guess:45:57")
    assert first.base_sha256 == hashlib.sha256(known.encode()).hexdigest()
    assert (second.spans, second.base_sha256) == ("", hashlib.sha256(b"").hexdigest())


def test_model_scores_follow_the_target(spark):
    def text(words, i):
        return " ".join(random.Random(i).choices(words, k=50))

    texts = [text(["sun", "rain", "wind"] if i % 2 else ["stock", "price", "bond"], i) for i in range(200)]
    documents = _documents(spark, [*texts, None, "", "word"])
    models = fit_pair_models(documents, documents.where("doc_id < 100 AND doc_id % 2 = 1"))
    rows = {row.doc_id: row for row in score_documents(documents, models).collect()}
    assert len(rows) == 203 and min(rows[i].score for i in range(101, 200, 2)) > 0 > max(rows[i].score for i in range(100, 200, 2))
    assert rows[200].score == rows[201].score == 0 and [rows[i].n_words for i in (0, 200, 202)] == [50, 0, 1]
    without_target = fit_pair_models(documents, documents.limit(0))
    assert {row.score for row in score_documents(documents, without_target).collect()} == {0.0}


@pytest.mark.parametrize("share", [None, 2.0])
def test_models_hold_every_word_and_pair_seen_often_enough(spark, monkeypatch, share):
    if share:  # no entry is frequent, so all come through the join
        monkeypatch.setattr(lm_scores, "WORD_SHARE", share)
        monkeypatch.setattr(lm_scores, "PAIR_SHARE", share)
    filler = [" ".join(f"f{i % 7}x{j % 1000}" for j in range(200_000)) for i in range(6)]
    texts = ["rare find here", "rare find", "a rare find Rare once", "here here a", *filler, None]
    documents = _documents(spark, [*texts, texts[0]])
    models = fit_pair_models(documents, documents.where("doc_id < 3"))
    got = {row.doc_id: row for row in score_documents(documents, models).collect()}

    split = [(text or "").lower().split() for text in [*texts, texts[0]]]
    for side, chosen in (("target_loss", split[:3]), ("background_loss", split)):
        scale = sum(map(len, split[:3])) / sum(map(len, chosen))
        words, pairs = (Counter(x for text in part for x in made(text)) for part, made in
                        ((split, list), (split, lambda text: zip(text, text[1:], strict=False))))
        own, own_pairs = Counter(x for text in chosen for x in text), Counter(x for text in chosen for x in zip(text, text[1:], strict=False))
        known = {word: own[word] * scale for word, n in words.items() if n >= 3}
        every = sum(map(len, split[:3]))
        unknown = every - sum(known.values())
        after = defaultdict(float)
        for pair, n in pairs.items():
            after[pair[0]] += own_pairs[pair] * scale * (n >= 3)
        for i in (0, 1, 2, 3, 11):
            loss = 0.0
            for before, word in zip([None, *split[i]], split[i], strict=False):
                chance = (known.get(word, unknown) + 1) / (every + len(known) + 1)
                seen = own_pairs[before, word] * scale * (pairs[before, word] >= 3)
                loss -= math.log2((seen + 20 * chance) / (after[before] + 20))
            assert getattr(got[i], side) == pytest.approx(loss / len(split[i]))


def test_empty_tables_give_no_rows(spark):
    none = _documents(spark, ["x"]).limit(0)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        near_duplicates(none), drop_near_duplicates(none), mix_sources(none), count_tokens(none, model), scan_secrets(none),
        score_quality(none, fit_quality(none, labels)), score_documents(none, fit_pair_models(none, none)),
        pack_documents(none.withColumn("cluster", F.lit("c"))),
    ]
    assert [result.count() for result in results] == [0] * len(results)
